-- uses: load_touches as touches, load_messages as messages, load_conversions as conversions
-- uses: load_payouts as payouts, load_ad_events as ad_events
-- uses: load_email_rates as email_rates, load_sms_rates as sms_rates, mart_with_network
SELECT * FROM mart_with_network
