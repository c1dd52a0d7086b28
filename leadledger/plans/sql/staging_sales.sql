-- uses: staging_layer_build
SELECT partner_id, country, sales, revenue FROM staging_layer_build WHERE sales IS NOT NULL
