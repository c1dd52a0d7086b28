-- uses: payout_status_history
WITH RECURSIVE monthly AS (
    SELECT partner_id, date_trunc('month', booked_at)::DATE AS month,
           coalesce(sum(revenue) FILTER (kind = 'valid_from'), 0) AS approved,
           coalesce(sum(revenue) FILTER (kind = 'valid_to'), 0) AS reversed,
           row_number() OVER (PARTITION BY partner_id ORDER BY min(booked_at)) AS number
    FROM (FROM payout_status_history WHERE status = 1) UNPIVOT (booked_at FOR kind IN (valid_from, valid_to))
    GROUP BY 1, 2
), statements AS (
    SELECT *, approved - reversed AS balance FROM monthly WHERE number = 1
    UNION ALL
    SELECT m.*, m.approved - m.reversed + least(s.balance, 0)
    FROM statements s JOIN monthly m ON m.partner_id IS NOT DISTINCT FROM s.partner_id AND m.number = s.number + 1
)
SELECT partner_id, month, approved::DOUBLE AS approved, reversed::DOUBLE AS reversed,
       greatest(balance, 0)::DOUBLE AS payable, least(balance, 0)::DOUBLE AS carried
FROM statements
