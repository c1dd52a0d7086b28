-- Of a customer's touches at the same time, the one that arrived last.
SELECT crm_id, created_at, seq, utm_source, utm_campaign
FROM touches
WHERE crm_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crm_id, created_at ORDER BY seq DESC) = 1
