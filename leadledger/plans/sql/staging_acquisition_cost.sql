-- uses: staging_layer_build
SELECT partner_id, country, cost_cpa FROM staging_layer_build WHERE cost_cpa IS NOT NULL
