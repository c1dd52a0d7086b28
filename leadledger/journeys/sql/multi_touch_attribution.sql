-- uses: valid_sales
WITH paths AS (
    SELECT t.utm_source, coalesce(s.revenue, 0)::DOUBLE AS amount, count(*) OVER (PARTITION BY s.seq) AS n,
           row_number() OVER (PARTITION BY s.seq ORDER BY t.created_at, t.seq) AS place
    FROM valid_sales s
    JOIN touches t ON t.crm_id = s.sub_id_7 AND t.created_at BETWEEN s.created_at - INTERVAL 30 DAY AND s.created_at
)
SELECT model, utm_source, sum(weight) AS sales, sum(weight * amount) AS revenue
FROM (
    SELECT *, unnest(['first', 'last', 'linear']) AS model,
           unnest([(place = 1)::DOUBLE, (place = n)::DOUBLE, 1 / n]) AS weight
    FROM paths
)
WHERE weight > 0
GROUP BY ALL
