-- Sales of any channel that pass the noise filter.
SELECT *
FROM conversions
WHERE status = 'sale'
  AND regexp_full_match(ts, 'Broker (MX|CO|ES|RO|PH|VN)')
  AND regexp_full_match(campaign_group, '(Broker|Finance) (MX|CO|ES|RO|PH|VN)')
