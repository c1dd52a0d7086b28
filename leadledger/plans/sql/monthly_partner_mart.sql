-- uses: monthly_measures as mart_measures, partner_mart
SELECT * FROM partner_mart
