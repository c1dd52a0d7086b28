-- uses: daily_money
WITH balances AS (
    SELECT *, sum(income - spend) OVER (PARTITION BY partner_id, country ORDER BY day) AS balance FROM daily_money
)
SELECT partner_id, country, min(day) AS first_day, min(day) FILTER (worst_to_come >= 0) AS payback_day,
       (payback_day - first_day)::INT AS days_to_payback, min(balance)::DOUBLE / 41 AS lowest_balance,
       sum(income - spend)::DOUBLE / 41 AS final_balance
FROM (SELECT *, min(balance) OVER (PARTITION BY partner_id, country ORDER BY day DESC) AS worst_to_come FROM balances)
GROUP BY partner_id, country
