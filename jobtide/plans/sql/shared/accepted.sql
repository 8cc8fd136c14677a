-- uses: last_pages
-- A full page counts if all pages before it are full, and page 0 announces it.
SELECT * FROM last_pages
WHERE status = 'full' AND page >= 0
WINDOW in_order AS (PARTITION BY search_id, keyword, date_from ORDER BY page)
QUALIFY page = row_number() OVER in_order - 1
    AND page <= greatest(coalesce(first_value(pages) OVER in_order, 0), 0)
