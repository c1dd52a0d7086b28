-- Each key's dated leads, income and spend. Amounts are in UAH, in which their sums are exact.
-- uses: postings
SELECT day, partner_id, country, coalesce(sum(all_leads), 0) AS leads,
       sum(41 * coalesce(revenue, retention_revenue, adsense_revenue, 0)) AS income,
       sum(coalesce(41 * cost_cpa, 41 * cost_email, sms_uah, 0)) AS spend
FROM postings
WHERE day IS NOT NULL
GROUP BY ALL
