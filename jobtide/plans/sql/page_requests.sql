-- uses: last_pages
WITH needed AS (
    SELECT search_id, keyword, date_from,
        unnest(range(CASE WHEN status = 'full' AND pages > 0 THEN pages + 1 ELSE 1 END))::INT AS page,
        replace(replace(replace(url_encode(keyword), '%20', '+'), '%2A', '*'), '~', '%7E') AS encoded
    FROM last_pages
    WHERE last_pages.page = 0
)
SELECT search_id, keyword, date_from, page,
    concat(
        'https://api.jobs.example/vacancies?text=', encoded, '&date_from=', date_from,
        '&date_to=', date_from + 1, '&page=', page, '&per_page=100'
    ) AS url
FROM needed
