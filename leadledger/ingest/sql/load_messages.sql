-- uses: checked_lines
SELECT seq, f[1]::BIGINT AS lead_id, f[2] AS subid, f[3]::BIGINT AS id, f[4] AS scenario_name, f[5] AS status,
       f[6] AS action, f[7] AS postback_status, strptime(f[8], '%d-%m-%Y')::DATE AS date
FROM checked_lines WHERE feed = 'messages' AND reason IS NULL
