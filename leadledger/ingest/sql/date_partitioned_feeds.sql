SELECT feed, day, count(*) AS stored_rows, sum(amount)::DOUBLE AS amount
FROM (
    SELECT 'touches' AS feed, created_at::DATE AS day, NULL::DECIMAL(20, 8) AS amount FROM touches
    UNION ALL SELECT 'messages', date, NULL FROM messages
    UNION ALL SELECT 'conversions', created_at::DATE, coalesce(revenue, 0) FROM conversions
    UNION ALL SELECT 'payouts', created_at::DATE, coalesce(revenue, 0) FROM payouts
    UNION ALL SELECT 'ad_events', date, coalesce(total_revenue, 0) FROM ad_events
)
GROUP BY ALL
