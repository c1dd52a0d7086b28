-- uses: newest_conversions
SELECT conversion_id, * EXCLUDE (conversion_id) FROM newest_conversions WHERE conversion_id IS NOT NULL
