WITH cells AS (
    UNPIVOT (SELECT 'touches' AS feed, country, action, utm_source FROM touches) ON COLUMNS(* EXCLUDE (feed))
    UNION ALL
    UNPIVOT (SELECT 'messages' AS feed, action, postback_status FROM messages) ON COLUMNS(* EXCLUDE (feed))
    UNION ALL
    UNPIVOT (SELECT 'conversions' AS feed, country, status, sub_id_4, ts, campaign_group FROM conversions)
        ON COLUMNS(* EXCLUDE (feed))
    UNION ALL
    UNPIVOT (SELECT 'payouts' AS feed, country FROM payouts) ON country
    UNION ALL
    UNPIVOT (SELECT 'ad_events' AS feed, country, event_name FROM ad_events) ON COLUMNS(* EXCLUDE (feed))
), plain AS (
    SELECT *, lower(trim(value, ' ')) AS word FROM cells
)
SELECT feed, name AS column_name, value AS written,
       CASE WHEN word = 'cpa' THEN 'CPA'
            WHEN name IN ('ts', 'campaign_group') THEN upper(word[1]) || word[2:-3] || upper(word[-2:])
            ELSE word END AS meant,
       count(*) AS row_count
FROM plain
WHERE written <> meant AND regexp_full_match(word, CASE name
    WHEN 'country' THEN 'mx|co|es|ro|ph|vn'
    WHEN 'action' THEN if(feed = 'touches', 'registration|login', 'email|sms')
    WHEN 'utm_source' THEN 'cpa|google|facebook|tiktok|bigo|bing|zalo'
    WHEN 'postback_status' THEN 'delivrd'
    WHEN 'status' THEN 'sale'
    WHEN 'sub_id_4' THEN 'cpa|email|sms|push|trafficback|push-pwa'
    WHEN 'ts' THEN 'broker (mx|co|es|ro|ph|vn)'
    WHEN 'campaign_group' THEN '(broker|finance) (mx|co|es|ro|ph|vn)'
    ELSE 'ad_impression' END)
GROUP BY 1, 2, 3, 4
