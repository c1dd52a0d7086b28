-- The nine base measures per month, partner and country.
-- uses: postings
SELECT date_trunc('month', day)::DATE AS month, partner_id, country,
       coalesce(sum(COLUMNS(['registrations', 'all_leads', 'sales'])), 0)::BIGINT,
       coalesce(sum(COLUMNS(['revenue', 'retention_revenue', 'cost_cpa', 'cost_email'])), 0)::TEXT::DOUBLE,
       coalesce(sum(sms_uah), 0)::TEXT::DOUBLE / 41 AS cost_sms,
       coalesce(sum(adsense_revenue), 0)::TEXT::DOUBLE AS adsense_revenue
FROM postings
WHERE day IS NOT NULL
GROUP BY ALL
