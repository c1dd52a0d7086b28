-- uses: traced_sends
SELECT id, action, date, country, rate_seq, price::DOUBLE / per_usd AS cost_usd FROM traced_sends
