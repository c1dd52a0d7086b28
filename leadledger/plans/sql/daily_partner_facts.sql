-- uses: postings
SELECT day, partner_id, country,
       coalesce(sum(COLUMNS(['registrations', 'all_leads', 'sales'])), 0)::BIGINT,
       coalesce(sum(COLUMNS(['revenue', 'retention_revenue', 'cost_cpa', 'cost_email'])), 0)::DOUBLE,
       coalesce(sum(sms_uah), 0)::DOUBLE / 41 AS cost_sms,
       coalesce(sum(adsense_revenue), 0)::DOUBLE AS adsense_revenue
FROM postings
GROUP BY ALL
