SELECT * FROM main.email_rates r
WHERE NOT EXISTS (FROM main.email_rates e WHERE e.seq < r.seq AND e.dt_from >= r.dt_from)
