SELECT crm_id, count(DISTINCT affid) AS partners, first(affid ORDER BY seq) AS owner_partner_id,
       first(affid ORDER BY created_at, seq) FILTER (created_at IS NOT NULL) AS earliest_partner_id,
       last(affid ORDER BY created_at, seq) FILTER (created_at IS NOT NULL) AS latest_partner_id,
       coalesce(earliest_partner_id <> owner_partner_id, false) AS order_matters
FROM touches
WHERE crm_id IS NOT NULL AND affid IS NOT NULL
GROUP BY crm_id
HAVING count(DISTINCT affid) > 1
