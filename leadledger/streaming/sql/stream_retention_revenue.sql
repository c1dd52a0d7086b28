-- uses: credited_sales
SELECT partner_id, country, count(*) AS retention_sales, sum(revenue)::DOUBLE AS retention_revenue
FROM credited_sales GROUP BY ALL
