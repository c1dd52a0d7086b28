-- Each customer's earliest registration.
SELECT crm_id, created_at AS started_at, affid AS partner_id, country
FROM touches
WHERE action = 'registration' AND crm_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crm_id ORDER BY created_at, seq) = 1
