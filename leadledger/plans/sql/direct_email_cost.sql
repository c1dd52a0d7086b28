-- uses: touch_pairings
SELECT partner_id, country, sum(amount)::DOUBLE AS cost_email FROM touch_pairings WHERE kind = 'email' GROUP BY ALL
