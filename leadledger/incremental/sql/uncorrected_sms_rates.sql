SELECT * FROM main.sms_rates r
WHERE NOT EXISTS (FROM main.sms_rates e WHERE e.country = r.country AND e.seq < r.seq AND e.dt_from >= r.dt_from)
