-- Each customer's first touch, in order of arrival, that names a partner.
SELECT crm_id, affid AS partner_id, country
FROM touches
WHERE crm_id IS NOT NULL AND affid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crm_id ORDER BY seq) = 1
