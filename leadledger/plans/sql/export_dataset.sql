-- uses: mart_with_network
SELECT partner_id, network_id, country,
       replace(COLUMNS(* EXCLUDE (partner_id, network_id, country))::TEXT, '.', ',')
FROM mart_with_network
