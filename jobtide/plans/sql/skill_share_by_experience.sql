-- uses: mentioned, stats(vacancies)
WITH bases AS (SELECT experience.name AS level, count(key_skills) AS base FROM vacancies GROUP BY ALL),
cells AS (SELECT experience.name AS level, skill, count(*) AS mentions FROM mentioned GROUP BY ALL)
SELECT level AS experience, skill, mentions, mentions / base * 100 AS share,
    overall.count AS overall_share, share / overall_share AS lift
FROM cells
JOIN bases USING (level)
JOIN stats_vacancies overall ON overall.stat = 'skillWordCount' AND overall.keyword = skill
