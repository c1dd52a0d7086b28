-- uses: checked_lines
SELECT seq, f[1]::DATE AS date, f[2] AS country, f[3] AS aff_id, f[4] AS event_name, f[5]::BIGINT AS transactions,
       f[6]::DECIMAL(20, 8) AS ad_revenue, f[7]::DECIMAL(20, 8) AS total_revenue
FROM checked_lines WHERE feed = 'ad_events' AND reason IS NULL
