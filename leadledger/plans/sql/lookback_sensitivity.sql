-- uses: credited_sales
SELECT partner_id, country, lookback_days, count(*) FILTER (recent) AS retention_sales,
       coalesce(sum(revenue) FILTER (recent), 0)::DOUBLE AS retention_revenue,
       count(*) FILTER (recent) / count(*) * 100 AS kept_pct
FROM (
    SELECT *, created_at <= touched_at + to_days(lookback_days) AS recent
    FROM (SELECT *, unnest([1, 7, 30, 90]) AS lookback_days FROM credited_sales)
)
GROUP BY ALL
