-- The nine base measures of the mart's keys, summed at each level of the dashboard's hierarchy.
-- uses: postings, staging_leads
SELECT CASE grouping(network_id, partner_id, country)
           WHEN 1 THEN 'partner' WHEN 2 THEN 'network_country' WHEN 3 THEN 'network' WHEN 6 THEN 'country'
           ELSE 'total' END AS level,
       network_id, partner_id, country,
       coalesce(sum(COLUMNS(['registrations', 'all_leads', 'sales'])), 0)::BIGINT,
       coalesce(sum(COLUMNS(['revenue', 'retention_revenue', 'cost_cpa', 'cost_email', 'adsense_revenue'])), 0)::DOUBLE,
       coalesce(sum(sms_uah), 0)::DOUBLE / 41 AS cost_sms
FROM (
    SELECT *, split_part(partner_id, '_', 1) AS network_id
    FROM postings SEMI JOIN staging_leads USING (partner_id, country)
)
GROUP BY GROUPING SETS ((network_id, partner_id), (network_id, country), (network_id), (country), ())
HAVING count(*) > 0
