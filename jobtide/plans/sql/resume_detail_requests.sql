-- uses: accepted_hits, details
SELECT id, count(*) AS hits, count(DISTINCT search_id) AS searches,
    'https://api.jobs.example/vacancies/' || id AS url
FROM accepted_hits
WHERE id NOT IN (SELECT id FROM details)
GROUP BY id
