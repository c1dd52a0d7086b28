-- The nine base measures of every row of direct_leads. Money under a null key belongs to nobody.
-- uses: direct_leads, direct_sales, direct_retention_revenue, direct_acquisition_cost
-- uses: direct_email_cost, direct_sms_cost, direct_ad_revenue
WITH money AS (
    FROM direct_sales UNION ALL BY NAME FROM direct_retention_revenue UNION ALL BY NAME FROM direct_acquisition_cost
    UNION ALL BY NAME FROM direct_email_cost UNION ALL BY NAME FROM direct_sms_cost
    UNION ALL BY NAME FROM direct_ad_revenue
)
SELECT partner_id, country, coalesce(max(COLUMNS(* EXCLUDE (partner_id, country))), 0)
FROM (FROM direct_leads UNION ALL BY NAME FROM money WHERE partner_id IS NOT NULL AND country IS NOT NULL) stacked
GROUP BY partner_id, country
HAVING count(stacked.all_leads) > 0
