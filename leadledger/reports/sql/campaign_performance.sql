-- uses: valid_sales, asof_last_touch
WITH credit AS (
    SELECT touch_seq AS seq, count(*) AS n, sum(revenue) AS amount
    FROM valid_sales JOIN asof_last_touch USING (seq) GROUP BY touch_seq
)
SELECT utm_source, utm_campaign, count(*) FILTER (action IN ('registration', 'login')) AS all_leads,
       coalesce(sum(n), 0)::BIGINT AS sales, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       revenue / nullif(all_leads, 0) AS epl
FROM touches LEFT JOIN credit USING (seq)
GROUP BY utm_source, utm_campaign
