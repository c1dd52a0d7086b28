-- uses: checked_lines
SELECT seq, f[1]::BIGINT AS lead_id, f[2] AS crm_id, f[3] AS utm_source, f[4] AS utm_campaign, f[5] AS utm_term,
       f[6]::DECIMAL(20, 8) AS payout, f[7] AS currency, f[8] AS action,
       strptime(f[9], '%d-%m-%Y %H:%M:%S') AS created_at, f[10] AS affid, f[11] AS country, f[12] AS utm_adgroup
FROM checked_lines WHERE feed = 'touches' AND reason IS NULL
