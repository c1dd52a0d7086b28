-- uses: hierarchy_measures as mart_measures, unrounded_mart
SELECT * FROM unrounded_mart
