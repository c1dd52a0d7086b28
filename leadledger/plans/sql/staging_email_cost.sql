-- uses: staging_layer_build
SELECT partner_id, country, cost_email FROM staging_layer_build WHERE cost_email IS NOT NULL
