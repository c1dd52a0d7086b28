-- uses: deciding_touches
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY crm_id ORDER BY created_at)
              - row_number() OVER (PARTITION BY crm_id, utm_source ORDER BY created_at) AS run
    FROM deciding_touches
)
SELECT crm_id, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY crm_id ORDER BY min(created_at)) AS valid_to,
       utm_source, count(*) AS touch_count
FROM runs
GROUP BY crm_id, utm_source, run
