-- uses: postings
WITH paused AS (
    SELECT employer.id AS employer_id, area.id AS area_id, name, day, id,
        day - lag(day) OVER (PARTITION BY employer.id, area.id, name ORDER BY day) AS pause
    FROM postings
    WHERE day IS NOT NULL AND employer.id IS NOT NULL AND area.id IS NOT NULL AND name IS NOT NULL
),
chained AS (
    SELECT *,
        count(*) FILTER (pause > 30) OVER (PARTITION BY employer_id, area_id, name ORDER BY day) AS chain
    FROM paused
)
SELECT employer_id, area_id, name, min(day) AS first_day, max(day) AS last_day,
    count(*) AS vacancies, min(id) AS min_id
FROM chained
GROUP BY employer_id, area_id, name, chain
HAVING count(*) >= 2
