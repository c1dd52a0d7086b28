-- uses: checked_lines
SELECT seq, f[1] AS country, f[2]::DATE AS dt_from, f[3]::DATE AS dt_to, f[4]::DECIMAL(20, 8) AS cost_uah
FROM checked_lines WHERE feed = 'sms_rates' AND reason IS NULL
