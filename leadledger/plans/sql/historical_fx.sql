-- uses: credited_sends
WITH quotes AS (
    SELECT rate_date, arg_max(uah_per_usd, seq) AS uah_per_usd FROM fx_rates WHERE uah_per_usd > 0 GROUP BY rate_date
)
SELECT partner_id, country, count(*) AS sends, count(*) - count(uah_per_usd) AS unconverted_sends,
       sum(price)::DOUBLE AS cost_uah, coalesce(sum(price::DOUBLE / uah_per_usd::DOUBLE), 0) AS cost_sms,
       sum(price)::DOUBLE / 41 AS cost_sms_fixed
FROM credited_sends ASOF LEFT JOIN quotes ON date >= rate_date
WHERE action = 'sms'
GROUP BY ALL
