-- uses: customer_owners
WITH clicks AS (
    SELECT crm_id, created_at,
           count(*) OVER (PARTITION BY crm_id ORDER BY epoch_us(created_at)
                          RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS burst
    FROM touches WHERE action = 'click_offer' AND crm_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT crm_id, partner_id, max(burst) AS peak_clicks, first(created_at ORDER BY burst DESC, created_at) AS peak_at,
       count(*) AS total_clicks
FROM clicks LEFT JOIN customer_owners USING (crm_id)
GROUP BY ALL
HAVING max(burst) >= 10
