-- uses: staging_layer_build
SELECT partner_id, country, adsense_revenue FROM staging_layer_build WHERE adsense_revenue IS NOT NULL
