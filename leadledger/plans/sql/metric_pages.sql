-- uses: partner_mart
SELECT CASE WHEN metric IN ('registrations', 'all_leads', 'unique_pct', 'cost_cpa') THEN 'leads'
            WHEN metric = 'adsense_revenue' THEN 'ads'
            WHEN metric IN ('epl_total', 'gpm_pct') OR suffix(metric, '_tot') THEN 'overview'
            ELSE 'sales' END AS page,
       partner_id, country, metric, value
FROM (SELECT partner_id, country, COLUMNS(* EXCLUDE (partner_id, country))::DOUBLE FROM partner_mart)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (partner_id, country))))
