-- uses: uncorrected_email_rates as email_rates, uncorrected_sms_rates as sms_rates, daily_partner_facts
SELECT * FROM daily_partner_facts
