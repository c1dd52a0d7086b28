-- uses: valid_sales, asof_last_touch, staging_leads
WITH traced AS (
    SELECT c.*, a.touch_seq, a.paid_touch, if(c.sub_id_4 = 'CPA', c.sub_id_5, a.owner_partner_id) AS partner
    FROM conversions c JOIN asof_last_touch a USING (seq)
)
SELECT c.country,
       CASE WHEN status IS DISTINCT FROM 'sale' THEN 'not_sale'
            WHEN seq NOT IN (SELECT seq FROM valid_sales) THEN 'noise'
            WHEN coalesce(sub_id_4, '') NOT IN ('CPA', 'email', 'sms', 'push', 'trafficback', 'push-pwa')
                THEN 'other_channel'
            WHEN sub_id_4 <> 'CPA' AND touch_seq IS NULL THEN 'no_touch'
            WHEN sub_id_4 <> 'CPA' AND NOT paid_touch THEN 'other_source'
            WHEN partner IS NULL OR c.country IS NULL THEN 'no_key'
            WHEN l.all_leads IS NULL THEN 'no_leads'
            WHEN sub_id_4 = 'CPA' THEN 'booked_new'
            ELSE 'booked_retention' END AS outcome,
       count(*) AS row_count, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM traced c LEFT JOIN staging_leads l ON l.partner_id = c.partner AND l.country = c.country
GROUP BY 1, 2
