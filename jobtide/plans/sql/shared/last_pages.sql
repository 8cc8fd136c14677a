-- uses: search_pages
-- The last response for each page of each search day.
SELECT * FROM search_pages
QUALIFY seq = max(seq) OVER (PARTITION BY search_id, keyword, date_from, page)
