-- uses: traced_sends
SELECT c.action, c.seq AS rate_seq, c.country, c.dt_from, c.dt_to, count(s.id) AS covered_sends,
       count(*) FILTER (s.rate_seq = c.seq) AS priced_sends,
       coalesce(sum(s.price::DOUBLE / s.per_usd) FILTER (s.rate_seq = c.seq), 0) AS cost_usd
FROM (
    SELECT 'email' AS action, * FROM email_rates UNION ALL BY NAME SELECT 'sms' AS action, * FROM sms_rates
) c
LEFT JOIN traced_sends s
    ON s.action = c.action AND (c.action = 'email' OR s.country = c.country)
   AND s.date >= c.dt_from AND coalesce(s.date < c.dt_to, true)
GROUP BY c.action, c.seq, c.country, c.dt_from, c.dt_to
