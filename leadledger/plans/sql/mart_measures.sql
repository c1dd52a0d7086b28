-- The nine base measures of the keys that have a lead.
-- uses: staging_layer_build
SELECT partner_id, country, coalesce(COLUMNS(* EXCLUDE (partner_id, country)), 0)
FROM staging_layer_build
WHERE all_leads IS NOT NULL
