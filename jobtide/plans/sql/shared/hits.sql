-- uses: search_pages
-- One row per listed vacancy on a well-formed page.
SELECT * FROM (
    SELECT seq, fetched_at, search_id, keyword, date_from, page,
        (generate_subscripts(ids, 1) - 1)::INT AS position, unnest(ids) AS id
    FROM search_pages
)
WHERE id IS NOT NULL
