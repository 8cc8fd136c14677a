WITH uses AS (
    SELECT 'scheduleWordCount' AS stat, schedule.name AS spelling, schedule.id AS code, count(*) AS n
    FROM vacancies GROUP BY ALL
    UNION ALL
    SELECT 'experienceWordCount', experience.name, experience.id, count(*) FROM vacancies GROUP BY ALL
),
names AS (
    SELECT stat, spelling, sum(n) AS total,
        first(code ORDER BY n DESC, code) FILTER (code IS NOT NULL) AS label_id
    FROM uses
    WHERE spelling IS NOT NULL
    GROUP BY stat, spelling
)
SELECT stat, label_id, first(spelling ORDER BY total DESC, spelling) AS keyword,
    count(*) AS spellings, sum(total)::BIGINT AS count
FROM names
GROUP BY stat, label_id, CASE WHEN label_id IS NULL THEN spelling END
