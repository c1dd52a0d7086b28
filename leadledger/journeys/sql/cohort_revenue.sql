-- uses: customer_starts, valid_sales
WITH members AS (
    SELECT *, date_trunc('month', started_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY partner_id, date_trunc('month', started_at)) AS customers
    FROM customer_starts
), aged AS (
    SELECT partner_id, cohort_month, customers, date_diff('month', cohort_month, created_at::DATE)::INT AS age_months,
           crm_id AS buyer, coalesce(revenue, 0) AS amount
    FROM members JOIN valid_sales ON sub_id_7 = crm_id AND created_at >= started_at
    UNION ALL
    SELECT DISTINCT partner_id, cohort_month, customers, 0, NULL, 0 FROM members
)
SELECT partner_id, cohort_month, age_months, customers, count(DISTINCT buyer) AS buyers, sum(amount)::DOUBLE AS revenue,
       (sum(sum(amount)) OVER (PARTITION BY partner_id, cohort_month ORDER BY age_months))::DOUBLE / customers
           AS revenue_per_customer
FROM aged
GROUP BY partner_id, cohort_month, age_months, customers
