-- uses: customer_owners
SELECT crm_id, count(*) AS touch_count, o.partner_id AS owner_partner_id, o.country AS owner_country,
       max(created_at) AS last_touch_at,
       last(utm_source ORDER BY created_at, seq) FILTER (created_at IS NOT NULL) AS last_source
FROM touches LEFT JOIN customer_owners o USING (crm_id)
WHERE crm_id IS NOT NULL
GROUP BY ALL
