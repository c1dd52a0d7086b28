SELECT affid AS partner_id, country, count(*) FILTER (action = 'registration') AS registrations, count(*) AS all_leads
FROM touches WHERE action IN ('registration', 'login') GROUP BY ALL
