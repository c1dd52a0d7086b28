-- uses: touch_pairings
SELECT partner_id, country, sum(amount)::DOUBLE AS retention_revenue
FROM touch_pairings WHERE kind = 'sale' GROUP BY ALL
