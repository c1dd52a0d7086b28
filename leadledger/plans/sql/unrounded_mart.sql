-- uses: mart_measures
SELECT * EXCLUDE (registrations, all_leads, sales, revenue, retention_revenue, cost_cpa, cost_email, cost_sms,
                  adsense_revenue),
       registrations, all_leads, registrations / nullif(all_leads, 0) * 100 AS unique_pct,
       revenue / nullif(all_leads, 0) AS epl_primary,
       (revenue + retention_revenue + adsense_revenue) / nullif(all_leads, 0) AS epl_total,
       sales, sales / nullif(all_leads, 0) * 100 AS cr_pct,
       revenue, cost_cpa, revenue - cost_cpa AS profit, profit / nullif(cost_cpa, 0) * 100 AS romi_new_user,
       retention_revenue, cost_email, cost_sms, cost_email + cost_sms AS retention_cost,
       retention_revenue - retention_cost AS retention_profit,
       retention_profit / nullif(retention_cost, 0) * 100 AS romi_retention,
       adsense_revenue, revenue + retention_revenue + adsense_revenue AS revenue_tot,
       cost_cpa + retention_cost AS cost_tot, revenue_tot - cost_tot AS profit_tot,
       profit_tot / nullif(revenue_tot, 0) * 100 AS gpm_pct, profit_tot / nullif(cost_tot, 0) * 100 AS romi_tot
FROM mart_measures
