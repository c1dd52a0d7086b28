-- uses: unrounded_mart
SELECT COLUMNS('^(month|partner_id|country|registrations|all_leads)$'),
       round_even(COLUMNS('^(unique|epl)') * 10000, 0) / 10000 + 0,
       sales,
       round_even(COLUMNS('^(cr|gpm|romi)_|revenue|cost|profit') * 10000, 0) / 10000 + 0
FROM unrounded_mart
