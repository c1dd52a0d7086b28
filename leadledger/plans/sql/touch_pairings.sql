-- Every pair of a touch with a repeat sale of its customer, or with a send and a period that covers it.
SELECT 'sale' AS kind, t.affid AS partner_id, c.country, c.revenue AS amount
FROM touches t JOIN conversions c ON c.sub_id_7 = t.crm_id
WHERE c.status = 'sale' AND c.sub_id_4 IN ('email', 'sms', 'push', 'trafficback', 'push-pwa')
UNION ALL
SELECT m.action, t.affid, t.country, card.price
FROM touches t
JOIN messages m ON m.subid = t.crm_id
JOIN (
    SELECT 'email' AS action, NULL AS country, dt_from, dt_to, cost_usd AS price FROM email_rates
    UNION ALL
    SELECT 'sms', country, dt_from, dt_to, cost_uah FROM sms_rates
) card ON card.action = m.action AND m.date BETWEEN card.dt_from AND card.dt_to - 1
WHERE m.action = 'email' OR card.country = t.country
