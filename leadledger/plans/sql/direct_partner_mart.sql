-- uses: direct_measures as mart_measures, unrounded_mart
SELECT * RENAME (all_leads AS leads) FROM unrounded_mart
