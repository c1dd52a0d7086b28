SELECT partner_full_id AS partner_id, country, sum(revenue)::DOUBLE AS cost_cpa
FROM payouts WHERE status = 1 GROUP BY ALL
