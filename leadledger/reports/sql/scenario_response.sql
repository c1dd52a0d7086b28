-- uses: valid_sales, distinct_messages
WITH answers AS (
    SELECT m.id, s.revenue
    FROM valid_sales s
    JOIN distinct_messages m ON m.subid = s.sub_id_7 AND m.action = s.sub_id_4
    WHERE m.postback_status = 'delivrd' AND s.created_at::DATE - m.date BETWEEN 0 AND 7
    QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY m.date DESC, m.id DESC) = 1
)
SELECT scenario_name, action, count(*) AS sends, count(*) FILTER (postback_status = 'delivrd') AS delivered,
       count(n) AS answered, coalesce(sum(n), 0)::BIGINT AS sales, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM distinct_messages LEFT JOIN (SELECT id, count(*) AS n, sum(revenue) AS amount FROM answers GROUP BY id) USING (id)
WHERE action IN ('email', 'sms', 'push')
GROUP BY ALL
