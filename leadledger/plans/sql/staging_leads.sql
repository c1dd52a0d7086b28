-- uses: staging_layer_build
SELECT partner_id, country, registrations, all_leads FROM staging_layer_build WHERE all_leads IS NOT NULL
