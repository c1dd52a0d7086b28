SELECT seq, conversion_id, country, ts, campaign_group, revenue
FROM conversions
WHERE country IN ('mx', 'co', 'es', 'ro', 'ph', 'vn')
  AND ts = 'Broker ' || upper(country)
  AND campaign_group IN ('Broker ' || upper(country), 'Finance ' || upper(country))
