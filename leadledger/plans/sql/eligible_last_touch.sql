-- uses: valid_sales, asof_last_touch
WITH advertising AS (
    SELECT crm_id, created_at, arg_max(utm_source, seq) AS source
    FROM touches
    WHERE utm_source IN ('CPA', 'google', 'facebook', 'tiktok', 'bigo', 'bing', 'zalo')
    GROUP BY ALL
)
SELECT a.owner_partner_id AS partner_id, s.country, count(*) AS retention_sales,
       coalesce(sum(s.revenue), 0)::DOUBLE AS retention_revenue, count(*) FILTER (NOT a.paid_touch) AS regained_sales
FROM valid_sales s
JOIN asof_last_touch a USING (seq)
ASOF JOIN advertising t ON s.sub_id_7 = t.crm_id AND s.created_at >= t.created_at
WHERE s.sub_id_4 IN ('email', 'sms', 'push', 'trafficback', 'push-pwa')
  AND t.source = 'CPA' AND a.owner_partner_id IS NOT NULL AND s.country IS NOT NULL
GROUP BY ALL
