-- uses: windows, last_pages
WITH walked AS (
    SELECT search_id, keyword, date_from,
        unnest(range(greatest(coalesce(pages, 0), 0) + 1))::INT AS page
    FROM windows LEFT JOIN (SELECT * FROM last_pages WHERE page = 0) USING (search_id, keyword, date_from)
),
stops AS (
    SELECT search_id, date_from, keyword, page, coalesce(status, 'missing') AS outcome
    FROM walked LEFT JOIN last_pages USING (search_id, keyword, date_from, page)
    WHERE outcome <> 'full'
    QUALIFY page = min(page) OVER (PARTITION BY search_id, date_from)
)
SELECT * EXCLUDE (outcome), CASE WHEN outcome = 'missing' THEN 'missing' ELSE 'failed' END AS reason
FROM stops
WHERE outcome <> 'empty'
