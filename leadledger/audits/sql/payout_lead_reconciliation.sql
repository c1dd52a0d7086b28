-- uses: newest_payouts
WITH charged AS (
    SELECT partner_full_id AS partner_id, country, date_trunc('month', created_at)::DATE AS month,
           count(*) AS n, sum(revenue) AS cost
    FROM newest_payouts WHERE status = 1 GROUP BY ALL
), signed_up AS (
    SELECT affid AS partner_id, country, date_trunc('month', created_at)::DATE AS month,
           count(DISTINCT crm_id) AS customers
    FROM touches WHERE action = 'registration' AND crm_id IS NOT NULL GROUP BY ALL
)
SELECT partner_id, country, month, coalesce(n, 0) AS charges, coalesce(cost, 0)::DOUBLE AS cost_cpa,
       coalesce(customers, 0) AS registered, greatest(charges - registered, 0) AS excess_charges,
       coalesce(cost_cpa * excess_charges / n, 0) AS excess_cost
FROM charged FULL JOIN signed_up USING (partner_id, country, month)
WHERE partner_id IS NOT NULL AND country IS NOT NULL AND month IS NOT NULL
