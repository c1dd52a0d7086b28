-- uses: second_quarter_postings as postings, partner_mart
SELECT * FROM partner_mart
