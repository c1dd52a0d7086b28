-- uses: credited_sends
SELECT date, partner_id, country, action, count(*) AS sends, sum(price)::DOUBLE / per_usd AS cost_usd
FROM (SELECT DISTINCT * FROM credited_sends)
GROUP BY date, partner_id, country, action, per_usd
