-- A source can only change at the midnight that starts or ends a day with a touch.
-- uses: customer_owners, deciding_touches
WITH midnights AS (
    SELECT DISTINCT crm_id, unnest([created_at::DATE, created_at::DATE + 1]) AS day FROM deciding_touches
), judged AS (
    SELECT m.crm_id, m.day, coalesce(t.utm_source = 'CPA', false) AS paid
    FROM midnights m ASOF LEFT JOIN deciding_touches t ON m.crm_id = t.crm_id AND m.day::TIMESTAMP >= t.created_at
)
SELECT p.crm_id, o.partner_id, o.country, min(p.day) AS dt_from, u.day AS dt_to
FROM (FROM judged WHERE paid) p
JOIN customer_owners o ON o.crm_id = p.crm_id AND o.country IS NOT NULL
ASOF LEFT JOIN (FROM judged WHERE NOT paid) u ON u.crm_id = p.crm_id AND p.day < u.day
GROUP BY ALL
