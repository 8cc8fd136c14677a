-- uses: stats(vacancies), stats(merged)
SELECT stat, keyword, coalesce(earlier.count, 0) AS count_before, coalesce(later.count, 0) AS count_after
FROM stats_vacancies earlier FULL JOIN stats_merged later USING (stat, keyword)
