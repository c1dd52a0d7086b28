-- Sums pass through text so that each becomes the double nearest to its exact value.
-- uses: postings
SELECT partner_id, country,
       sum(registrations)::BIGINT AS registrations, sum(all_leads)::BIGINT AS all_leads, sum(sales)::BIGINT AS sales,
       sum(revenue)::TEXT::DOUBLE AS revenue, sum(retention_revenue)::TEXT::DOUBLE AS retention_revenue,
       sum(cost_cpa)::TEXT::DOUBLE AS cost_cpa, sum(cost_email)::TEXT::DOUBLE AS cost_email,
       sum(sms_uah)::TEXT::DOUBLE / 41 AS cost_sms, sum(adsense_revenue)::TEXT::DOUBLE AS adsense_revenue
FROM postings
GROUP BY ALL
