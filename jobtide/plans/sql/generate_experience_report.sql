-- uses: stats(vacancies)
SELECT rank, keyword, count::BIGINT AS count
FROM stats_vacancies
WHERE stat = 'experienceWordCount' AND rank <= 50
