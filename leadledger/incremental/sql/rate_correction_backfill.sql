-- uses: uncorrected_facts as facts_before, daily_partner_facts
SELECT day, partner_id, country, b.cost_email AS cost_email_before, a.cost_email AS cost_email_after,
       b.cost_sms AS cost_sms_before, a.cost_sms AS cost_sms_after
FROM facts_before b JOIN daily_partner_facts a USING (day, partner_id, country)
WHERE a.cost_email <> b.cost_email OR a.cost_sms <> b.cost_sms
