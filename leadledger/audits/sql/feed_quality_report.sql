WITH feed_rows AS (
    SELECT 'touches' AS feed, created_at AS time, country, crm_id AS customer, NULL::DECIMAL(20, 8) AS amount
    FROM touches
    UNION ALL SELECT 'messages', date, NULL, subid, NULL FROM messages
    UNION ALL SELECT 'conversions', created_at, country, sub_id_7, revenue FROM conversions
    UNION ALL SELECT 'payouts', created_at, country, NULL, revenue FROM payouts
    UNION ALL SELECT 'ad_events', date, country, NULL, total_revenue FROM ad_events
), different AS (
    SELECT 'touches' AS feed, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (seq) FROM touches)
    UNION ALL SELECT 'messages', count(*) FROM (SELECT DISTINCT * FROM messages)
    UNION ALL SELECT 'conversions', count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM conversions)
    UNION ALL SELECT 'payouts', count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM payouts)
    UNION ALL SELECT 'ad_events', count(*) FROM (SELECT DISTINCT * FROM ad_events)
)
SELECT d.feed, count(r.feed) AS total_rows, count(r.feed) - d.n AS repeated_rows,
       count(r.feed) - count(time) AS missing_time,
       CASE WHEN d.feed <> 'messages'
            THEN count(r.feed) - count(*) FILTER (country IN ('mx', 'co', 'es', 'ro', 'ph', 'vn')) END AS bad_country,
       CASE WHEN d.feed NOT IN ('payouts', 'ad_events') THEN count(r.feed) - count(customer) END AS missing_customer,
       CASE WHEN d.feed IN ('messages', 'conversions') THEN count(customer) - count(k.crm_id) END AS unknown_customer,
       CASE WHEN d.feed NOT IN ('touches', 'messages') THEN count(r.feed) - count(amount) END AS missing_amount,
       CASE WHEN d.feed NOT IN ('touches', 'messages') THEN count(*) FILTER (amount < 0) END AS negative_amount
FROM different d
LEFT JOIN feed_rows r ON r.feed = d.feed
LEFT JOIN (SELECT DISTINCT crm_id FROM touches) k ON k.crm_id = r.customer
GROUP BY d.feed, d.n
