-- uses: checked_lines
SELECT seq, f[1]::BIGINT AS conversion_id, f[2]::TIMESTAMP AS created_at, f[3] AS updated_at, f[4] AS status,
       f[5] AS sub_id_4, f[6] AS sub_id_5, f[7] AS sub_id_7, f[8] AS ts, f[9] AS campaign_group, f[10] AS country,
       f[11]::DECIMAL(20, 8) AS revenue, f[12] AS currency, f[13] AS click_id
FROM checked_lines WHERE feed = 'conversions' AND reason IS NULL
