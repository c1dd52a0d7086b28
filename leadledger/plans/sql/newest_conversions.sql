-- The newest version of each conversion, and all rows without an id.
SELECT *
FROM conversions
QUALIFY conversion_id IS NULL
     OR row_number() OVER (PARTITION BY conversion_id ORDER BY updated_at DESC NULLS LAST, seq DESC) = 1
