WITH paused AS (
    SELECT *,
           created_at > lag(created_at) OVER (PARTITION BY crm_id ORDER BY created_at, seq) + INTERVAL 30 MINUTE AS gap
    FROM touches WHERE crm_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT crm_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS touch_count,
       count(*) FILTER (action = 'click_offer') AS offer_clicks,
       first(utm_source ORDER BY created_at, seq) AS entry_source
FROM (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY crm_id ORDER BY created_at, seq) AS visit FROM paused)
GROUP BY crm_id, visit
