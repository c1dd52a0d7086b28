-- uses: staging_layer_build, staging_leads
SELECT partner_id, country, coalesce(COLUMNS(* EXCLUDE (partner_id, country, registrations, all_leads)), 0),
       partner_id IN (SELECT partner_id FROM staging_leads) AS partner_known
FROM staging_layer_build
WHERE all_leads IS NULL
