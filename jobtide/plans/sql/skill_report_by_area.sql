-- uses: mentioned
WITH bases AS (SELECT area.id AS area_id, count(key_skills) AS base FROM vacancies GROUP BY ALL)
SELECT area_id, row_number() OVER (PARTITION BY area_id ORDER BY count(*) DESC, skill)::INT AS rank,
    skill, count(*) AS mentions, count(*) / base * 100 AS share
FROM mentioned JOIN bases ON area.id = area_id
GROUP BY area_id, skill, base
QUALIFY rank <= 50
