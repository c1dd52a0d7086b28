SELECT sub_id_5 AS partner_id, country, count(*) AS sales, sum(revenue)::DOUBLE AS revenue
FROM conversions WHERE status = 'sale' AND sub_id_4 = 'CPA' GROUP BY ALL
