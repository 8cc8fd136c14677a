-- uses: stats(vacancies)
SELECT rank, keyword, count FROM stats_vacancies WHERE stat = 'skillWordCount' AND rank <= 50
