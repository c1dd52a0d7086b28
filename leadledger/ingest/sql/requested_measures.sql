-- The base measures of the two standing requests, with SMS at each day's exchange rate.
-- uses: postings
WITH quotes AS (
    SELECT rate_date, arg_max(uah_per_usd, seq) AS uah_per_usd FROM fx_rates WHERE uah_per_usd > 0 GROUP BY rate_date
), quoted AS (
    SELECT *, split_part(partner_id, '_', 1) AS network_id FROM postings ASOF LEFT JOIN quotes ON day >= rate_date
), requested AS (
    SELECT 'year' AS request, * FROM quoted WHERE year(day) = 2025
    UNION ALL
    SELECT 'autumn', * FROM quoted
    WHERE day BETWEEN DATE '2025-09-15' AND DATE '2025-11-14'
      AND country IN ('mx', 'es', 'vn') AND network_id IN ('23', '62', '305')
)
SELECT request, partner_id, network_id, country,
       coalesce(sum(COLUMNS(['registrations', 'all_leads', 'sales'])), 0)::BIGINT,
       coalesce(sum(COLUMNS(['revenue', 'retention_revenue', 'cost_cpa', 'cost_email', 'adsense_revenue'])), 0)::DOUBLE,
       coalesce(sum(sms_uah::DOUBLE / coalesce(uah_per_usd, 41)::DOUBLE), 0) AS cost_sms
FROM requested
GROUP BY request, partner_id, network_id, country
HAVING count(requested.all_leads) > 0
