-- uses: stats(vacancies)
SELECT stat, keyword, count FROM stats_vacancies
