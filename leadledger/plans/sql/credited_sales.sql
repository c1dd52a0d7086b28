-- The repeat sales that count for a partner.
-- uses: valid_sales, asof_last_touch
SELECT s.seq, s.sub_id_7 AS crm_id, s.sub_id_4 AS channel, s.created_at, a.touched_at,
       a.owner_partner_id AS partner_id, s.country, coalesce(s.revenue, 0) AS revenue
FROM valid_sales s JOIN asof_last_touch a USING (seq)
WHERE s.sub_id_4 IN ('email', 'sms', 'push', 'trafficback', 'push-pwa')
  AND a.paid_touch AND a.owner_partner_id IS NOT NULL AND s.country IS NOT NULL
