-- uses: customer_owners, deciding_touches
SELECT c.seq, t.seq AS touch_seq, t.created_at AS touched_at, t.utm_source AS last_source,
       o.partner_id AS owner_partner_id, o.country AS owner_country,
       coalesce(t.utm_source = 'CPA', false) AS paid_touch
FROM conversions c
ASOF LEFT JOIN deciding_touches t ON c.sub_id_7 = t.crm_id AND c.created_at >= t.created_at
LEFT JOIN customer_owners o ON c.sub_id_7 = o.crm_id
