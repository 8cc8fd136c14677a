-- uses: stats(vacancies)
SELECT keyword, count::BIGINT AS count FROM stats_vacancies WHERE stat = 'experienceWordCount'
