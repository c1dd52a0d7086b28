-- uses: arrivals
SELECT feed,
       CASE WHEN delay IS NULL THEN 'no_time' WHEN delay = 0 THEN 'in_order' WHEN delay <= 3600 THEN 'hour'
            WHEN delay <= 86400 THEN 'day' WHEN delay <= 7 * 86400 THEN 'week' WHEN delay <= 30 * 86400 THEN 'month'
            ELSE 'longer' END AS bucket,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY feed) * 100 AS share_pct,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT feed, (epoch_us(arrived_at) - epoch_us(created_at)) / 1e6 AS delay FROM arrivals)
GROUP BY feed, bucket
