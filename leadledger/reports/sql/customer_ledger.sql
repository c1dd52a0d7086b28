-- uses: customer_owners, credited_sales, credited_sends
WITH earned AS (
    SELECT crm_id, count(*) AS sold, sum(revenue) AS amount FROM credited_sales GROUP BY ALL
), spent AS (
    SELECT crm_id, count(*) AS sent, sum(price) FILTER (action = 'email') AS usd,
           sum(price) FILTER (action = 'sms') AS uah
    FROM credited_sends GROUP BY ALL
)
SELECT crm_id, partner_id, country, coalesce(sold, 0) AS retention_sales,
       coalesce(amount, 0)::DOUBLE AS retention_revenue, coalesce(sent, 0) AS sends,
       coalesce(usd, 0)::DOUBLE AS cost_email, coalesce(uah, 0)::DOUBLE / 41 AS cost_sms,
       retention_revenue - cost_email - cost_sms AS retention_profit
FROM customer_owners LEFT JOIN earned USING (crm_id) LEFT JOIN spent USING (crm_id)
