-- uses: touch_pairings
SELECT partner_id, country, sum(amount)::DOUBLE / 41 AS cost_sms FROM touch_pairings WHERE kind = 'sms' GROUP BY ALL
