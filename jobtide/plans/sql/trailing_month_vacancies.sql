-- uses: postings
SELECT id, day, created_at FROM postings WHERE day BETWEEN DATE '2024-02-29' AND DATE '2024-03-30'
