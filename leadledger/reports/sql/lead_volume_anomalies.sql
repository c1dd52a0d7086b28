WITH daily AS (
    SELECT affid AS partner_id, created_at::DATE AS day, count(*) AS n
    FROM touches WHERE action = 'registration' AND affid IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT d.partner_id, d.day, d.n, coalesce(b.n, 0) AS earlier
    FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM daily) d
    LEFT JOIN daily b ON b.partner_id = d.partner_id AND b.day = d.day - d.back
    WHERE d.n >= 5 AND d.day >= (SELECT min(day) + 28 FROM daily)
)
SELECT partner_id, day, n AS registrations, avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_stddev
FROM baselines
GROUP BY partner_id, day, n
HAVING sum(n - earlier) > 0
   AND sum(n - earlier) * sum(n - earlier) > 9 * (28 * sum(earlier * earlier) - sum(earlier) * sum(earlier))
