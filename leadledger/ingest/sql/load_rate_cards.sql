-- uses: load_email_rates, load_sms_rates
SELECT seq, feed, country, dt_from, dt_to, cost_usd, cost_uah
FROM (
    SELECT 'email_rates' AS feed, * FROM load_email_rates
    UNION ALL BY NAME
    SELECT 'sms_rates' AS feed, * FROM load_sms_rates
)
