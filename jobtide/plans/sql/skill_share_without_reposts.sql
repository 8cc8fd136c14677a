-- uses: stats(vacancies), stats(originals)
SELECT keyword AS skill, posted.count AS posted_share, coalesce(opened.count, 0) AS opening_share
FROM stats_vacancies posted LEFT JOIN stats_originals opened USING (stat, keyword)
WHERE stat = 'skillWordCount'
