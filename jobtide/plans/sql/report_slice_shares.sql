-- uses: stats(vacancies)
SELECT stat, rank, keyword, s.count::BIGINT AS count,
    s.count / sum(s.count) OVER (PARTITION BY stat) * 100 AS slice
FROM stats_vacancies s
WHERE stat <> 'skillWordCount' AND rank <= 50
