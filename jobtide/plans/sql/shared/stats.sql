-- The three statistics of a table of vacancies, ranked.
WITH counted AS (
    SELECT 'skillWordCount' AS stat, keyword,
        count(*) / (SELECT count(key_skills) FROM $source) * 100 AS count
    FROM (SELECT unnest(key_skills).name AS keyword FROM $source) GROUP BY keyword
    UNION ALL
    SELECT 'scheduleWordCount', schedule.name, count(*) FROM $source GROUP BY ALL
    UNION ALL
    SELECT 'experienceWordCount', experience.name, count(*) FROM $source GROUP BY ALL
)
SELECT stat, row_number() OVER (PARTITION BY stat ORDER BY count DESC, keyword)::INT AS rank,
    keyword, count
FROM counted
WHERE keyword IS NOT NULL
