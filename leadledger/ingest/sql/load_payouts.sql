-- uses: checked_lines
SELECT seq, f[1]::BIGINT AS id, f[2]::TIMESTAMP AS created_at, f[3] AS updated_at, f[4]::INT AS status,
       f[5]::BIGINT AS offer_id, f[6] AS country, f[7] AS currency, f[8]::DECIMAL(20, 8) AS revenue,
       f[9]::DECIMAL(20, 8) AS payouts, f[10] AS network_id, f[11] AS affiliates_params5, f[12] AS partner_full_id
FROM checked_lines WHERE feed = 'payouts' AND reason IS NULL
