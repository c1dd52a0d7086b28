SELECT seq,
       network_id || '_' || coalesce(if(suffix(affiliates_params5, '.0'), left(affiliates_params5, -2),
                                        affiliates_params5), '') AS partner_id,
       CASE WHEN network_id IS NULL THEN 'no_network' WHEN partner_full_id IS NULL THEN 'filled'
            WHEN partner_id = partner_full_id THEN 'same' ELSE 'differs' END AS verdict
FROM payouts
