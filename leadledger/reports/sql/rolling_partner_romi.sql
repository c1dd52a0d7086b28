-- uses: daily_money
SELECT d.day, partner_id, country, sum(w.leads)::BIGINT AS all_leads, sum(w.income)::DOUBLE / 41 AS revenue_tot,
       sum(w.spend)::DOUBLE / 41 AS cost_tot, revenue_tot / nullif(all_leads, 0) AS epl_total,
       (revenue_tot - cost_tot) / nullif(cost_tot, 0) * 100 AS romi_tot
FROM daily_money d JOIN daily_money w USING (partner_id, country)
WHERE w.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day, partner_id, country
