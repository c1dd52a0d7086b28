-- Every email and SMS with its owner, its last touch and the price in its card's currency.
-- uses: customer_owners, deciding_touches
WITH traced AS (
    SELECT m.*, o.partner_id, o.country, t.seq AS touch_seq, t.utm_source AS last_source
    FROM (SELECT * FROM messages WHERE action IN ('email', 'sms')) m
    ASOF LEFT JOIN deciding_touches t ON m.subid = t.crm_id AND m.date::TIMESTAMP >= t.created_at
    LEFT JOIN customer_owners o ON m.subid = o.crm_id
), cards AS (
    SELECT 'email' AS action, NULL AS country, seq, dt_from, dt_to, cost_usd AS price FROM email_rates
    UNION ALL
    SELECT 'sms', country, seq, dt_from, dt_to, cost_uah FROM sms_rates
), started_last AS (
    SELECT d.*, c.seq, c.dt_to, c.price
    FROM (SELECT DISTINCT action, country, date FROM traced) d
    JOIN cards c ON c.action = d.action AND (d.action = 'email' OR c.country = d.country) AND c.dt_from <= d.date
    QUALIFY row_number() OVER (PARTITION BY d.action, d.country, d.date ORDER BY c.dt_from DESC, c.seq DESC) = 1
)
SELECT m.*, r.seq AS rate_seq, r.price, CASE m.action WHEN 'sms' THEN 41 ELSE 1 END AS per_usd
FROM traced m
LEFT JOIN (SELECT * FROM started_last WHERE dt_to IS NULL OR date < dt_to) r
    ON r.action = m.action AND r.country IS NOT DISTINCT FROM m.country AND r.date = m.date
