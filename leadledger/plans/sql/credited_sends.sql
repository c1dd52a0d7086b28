-- The emails and SMS that a partner is charged for.
-- uses: traced_sends
SELECT id, subid AS crm_id, action, date, partner_id, country, coalesce(price, 0) AS price, per_usd
FROM traced_sends
WHERE last_source = 'CPA' AND partner_id IS NOT NULL AND country IS NOT NULL
