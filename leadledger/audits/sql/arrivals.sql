-- Each row's arrival: the greatest created_at of its table up to it.
SELECT *, max(created_at) OVER (PARTITION BY feed ORDER BY seq) AS arrived_at
FROM (
    SELECT 'touches' AS feed, seq, created_at FROM touches
    UNION ALL SELECT 'conversions', seq, created_at FROM conversions
    UNION ALL SELECT 'payouts', seq, created_at FROM payouts
)
