-- The lines of the seven feeds.
SELECT * FROM feed_lines WHERE feed IN ('touches', 'messages', 'conversions', 'payouts', 'ad_events')
UNION ALL
SELECT * FROM card_lines WHERE feed IN ('email_rates', 'sms_rates')
