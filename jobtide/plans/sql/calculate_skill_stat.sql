-- uses: stats(vacancies)
SELECT keyword, count FROM stats_vacancies WHERE stat = 'skillWordCount'
