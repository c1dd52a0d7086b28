SELECT DISTINCT * FROM ad_events
