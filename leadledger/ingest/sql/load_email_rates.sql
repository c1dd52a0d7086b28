-- uses: checked_lines
SELECT seq, f[1]::DATE AS dt_from, f[2]::DATE AS dt_to, f[3]::DECIMAL(20, 8) AS cost_usd
FROM checked_lines WHERE feed = 'email_rates' AND reason IS NULL
