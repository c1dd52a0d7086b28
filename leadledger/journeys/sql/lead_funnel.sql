-- uses: customer_starts, valid_sales
WITH clicks AS (
    SELECT *, (SELECT min(created_at) FROM touches t
               WHERE t.crm_id = s.crm_id AND action = 'click_offer' AND created_at >= started_at) AS clicked_at
    FROM customer_starts s
), first_sales AS (
    SELECT *, (SELECT min(created_at) FROM valid_sales
               WHERE sub_id_7 = crm_id AND created_at >= clicked_at) AS bought_at
    FROM clicks
), second_sales AS (
    SELECT *, (SELECT min(created_at) FROM valid_sales WHERE sub_id_7 = crm_id AND created_at > bought_at) AS again_at
    FROM first_sales
)
SELECT partner_id, country, count(*) AS registered, count(clicked_at) AS clicked, count(bought_at) AS bought,
       count(again_at) AS bought_again
FROM second_sales
GROUP BY ALL
