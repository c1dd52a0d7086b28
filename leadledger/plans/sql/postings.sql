-- Every row that counts, with what it adds to the measures.
-- uses: valid_sales, credited_sales, credited_sends
SELECT * FROM (
    SELECT created_at::DATE AS day, affid AS partner_id, country,
           (action = 'registration')::INT AS registrations, 1 AS all_leads
    FROM touches WHERE action IN ('registration', 'login')
    UNION ALL BY NAME
    SELECT created_at::DATE AS day, sub_id_5 AS partner_id, country,
           (conversion_id IS NOT NULL)::INT AS sales, coalesce(revenue, 0) AS revenue
    FROM valid_sales WHERE sub_id_4 = 'CPA'
    UNION ALL BY NAME
    SELECT created_at::DATE AS day, partner_id, country, revenue AS retention_revenue FROM credited_sales
    UNION ALL BY NAME
    SELECT created_at::DATE AS day, partner_full_id AS partner_id, country, coalesce(revenue, 0) AS cost_cpa
    FROM payouts WHERE status = 1
    UNION ALL BY NAME
    SELECT date AS day, partner_id, country, price AS cost_email FROM credited_sends WHERE action = 'email'
    UNION ALL BY NAME
    SELECT date AS day, partner_id, country, price AS sms_uah FROM credited_sends WHERE action = 'sms'
    UNION ALL BY NAME
    SELECT date AS day, nullif(aff_id, '(not set)') AS partner_id, country,
           coalesce(total_revenue, 0) AS adsense_revenue
    FROM ad_events WHERE event_name = 'ad_impression'
)
WHERE partner_id IS NOT NULL AND country IS NOT NULL
