-- uses: hits, details
SELECT id, (epoch_ms(max(h.fetched_at)) // 1000 - epoch_ms(max(r.fetched_at)) // 1000) / 86400 AS age_days,
    'https://api.jobs.example/vacancies/' || id AS url
FROM details JOIN raw_details r USING (seq) JOIN hits h USING (id)
GROUP BY id
HAVING age_days > 7
