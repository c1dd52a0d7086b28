-- uses: staging_layer_build
SELECT partner_id, country, retention_revenue FROM staging_layer_build WHERE retention_revenue IS NOT NULL
