WITH names AS (SELECT schedule.name AS schedule, experience.name AS experience FROM vacancies),
levels AS (
    SELECT 'pair' AS level, schedule, experience FROM names
    UNION ALL SELECT 'schedule', schedule, NULL FROM names
    UNION ALL SELECT 'experience', NULL, experience FROM names
    UNION ALL SELECT 'total', NULL, NULL FROM names
)
SELECT level, schedule, experience, count(*) AS count,
    count(*) / (SELECT count(*) FROM vacancies) * 100 AS share
FROM levels
GROUP BY level, schedule, experience
