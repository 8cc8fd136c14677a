-- uses: skill_sets
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY skill) AS size FROM skill_sets)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together,
    a.size AS vacancies_a, b.size AS vacancies_b
FROM sized a JOIN sized b ON a.id = b.id AND a.skill < b.skill
GROUP BY ALL
