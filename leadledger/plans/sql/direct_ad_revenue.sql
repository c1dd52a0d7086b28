SELECT aff_id AS partner_id, country, sum(total_revenue)::DOUBLE AS adsense_revenue
FROM ad_events WHERE event_name = 'ad_impression' AND aff_id <> '(not set)' GROUP BY ALL
