-- uses: mart_measures, direct_measures
SELECT *, direct_value / nullif(attributed_value, 0) AS ratio
FROM (
    SELECT partner_id, country,
           unnest(['sales', 'revenue', 'retention_revenue', 'cost_email', 'cost_sms']) AS measure,
           unnest([a.sales::DOUBLE, a.revenue, a.retention_revenue, a.cost_email, a.cost_sms]) AS attributed_value,
           unnest([d.sales::DOUBLE, d.revenue, d.retention_revenue, d.cost_email, d.cost_sms]) AS direct_value
    FROM mart_measures a JOIN direct_measures d USING (partner_id, country)
)
