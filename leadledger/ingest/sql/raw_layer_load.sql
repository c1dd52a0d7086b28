-- uses: load_touches, load_messages, load_conversions, load_payouts, load_ad_events, load_rate_cards, rejected_lines
WITH loaded AS (
    SELECT 'touches' AS feed, created_at::DATE AS day FROM load_touches
    UNION ALL SELECT 'messages', date FROM load_messages
    UNION ALL SELECT 'conversions', created_at::DATE FROM load_conversions
    UNION ALL SELECT 'payouts', created_at::DATE FROM load_payouts
    UNION ALL SELECT 'ad_events', date FROM load_ad_events
    UNION ALL SELECT feed, dt_from FROM load_rate_cards
)
SELECT f.feed,
       (SELECT count(DISTINCT file_name) FROM export_lines WHERE feed = f.feed) AS files,
       count(l.feed) AS loaded_rows,
       (SELECT count(*) FROM rejected_lines WHERE feed = f.feed) AS rejected_rows,
       min(l.day) AS first_date, max(l.day) AS last_date
FROM (SELECT DISTINCT feed FROM export_fields) f LEFT JOIN loaded l ON l.feed = f.feed
GROUP BY f.feed
