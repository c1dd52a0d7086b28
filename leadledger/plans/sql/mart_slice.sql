-- uses: mart_with_network
SELECT * FROM mart_with_network WHERE country IN ('mx', 'co', 'ph') AND network_id IN ('7', '23', '212')
