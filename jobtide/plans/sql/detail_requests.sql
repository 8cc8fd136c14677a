-- uses: hits
SELECT seq, position, search_id, date_from, page, id, 'https://api.jobs.example/vacancies/' || id AS url
FROM hits
