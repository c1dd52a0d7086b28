-- uses: customer_owners
WITH days AS (
    SELECT action, CASE WHEN action = 'sms' THEN country END AS country, date, count(*) AS sends
    FROM messages LEFT JOIN customer_owners o ON subid = crm_id
    WHERE date IS NOT NULL AND (action = 'email' OR action = 'sms' AND o.country IS NOT NULL)
    GROUP BY ALL
), counted AS (
    SELECT *, CASE action
        WHEN 'email' THEN (SELECT count(*) FROM email_rates WHERE dt_from <= date AND coalesce(dt_to > date, true))
        ELSE (SELECT count(*) FROM sms_rates r
              WHERE r.country = days.country AND dt_from <= date AND coalesce(dt_to > date, true))
        END AS periods
    FROM days
)
SELECT action, country, date, periods, if(periods = 0, 'gap', 'overlap') AS problem, sends
FROM counted WHERE periods <> 1
