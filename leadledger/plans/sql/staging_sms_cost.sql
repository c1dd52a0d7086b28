-- uses: staging_layer_build
SELECT partner_id, country, cost_sms FROM staging_layer_build WHERE cost_sms IS NOT NULL
