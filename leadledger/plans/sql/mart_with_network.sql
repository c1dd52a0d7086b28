-- uses: partner_mart
SELECT partner_id, split_part(partner_id, '_', 1) AS network_id, * EXCLUDE (partner_id) FROM partner_mart
