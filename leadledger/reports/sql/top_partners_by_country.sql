-- uses: partner_mart
SELECT country, side,
       row_number() OVER (PARTITION BY country, side ORDER BY -abs(profit_tot), partner_id)::INT AS place,
       partner_id, all_leads, profit_tot, romi_tot,
       profit_tot / sum(profit_tot) OVER (PARTITION BY country, side) * 100 AS share_pct
FROM (SELECT *, if(profit_tot > 0, 'best', 'worst') AS side FROM partner_mart WHERE profit_tot <> 0)
QUALIFY place <= 10
