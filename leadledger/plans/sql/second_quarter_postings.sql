-- uses: postings
SELECT * FROM postings WHERE day >= DATE '2025-04-01' AND day < DATE '2025-07-01'
