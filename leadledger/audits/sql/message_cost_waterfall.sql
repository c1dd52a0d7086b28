-- uses: traced_sends, staging_leads
SELECT action,
       CASE WHEN partner_id IS NULL THEN 'no_owner' WHEN touch_seq IS NULL THEN 'no_touch'
            WHEN last_source IS DISTINCT FROM 'CPA' THEN 'other_source' WHEN country IS NULL THEN 'no_country'
            WHEN price IS NULL THEN 'no_price' WHEN all_leads IS NULL THEN 'no_leads' ELSE 'booked' END AS outcome,
       count(*) AS sends, coalesce(sum(price / per_usd), 0)::DOUBLE AS cost_usd,
       count(*) FILTER (postback_status IS DISTINCT FROM 'delivrd') AS undelivered_sends,
       coalesce(sum(price / per_usd) FILTER (postback_status IS DISTINCT FROM 'delivrd'), 0)::DOUBLE
           AS undelivered_cost_usd
FROM (SELECT * REPLACE (price::DOUBLE AS price) FROM traced_sends) LEFT JOIN staging_leads USING (partner_id, country)
GROUP BY 1, 2
