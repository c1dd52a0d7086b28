-- uses: daily_partner_facts
SELECT day, partner_id, country, registrations, all_leads
FROM daily_partner_facts WHERE day IS NOT NULL AND all_leads > 0
