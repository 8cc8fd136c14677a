-- uses: stats(vacancies), stats(well_labelled)
WITH faults AS (
    SELECT 'scheduleWordCount' AS stat, id FROM vacancies WHERE schedule IS NOT NULL AND schedule.name IS NULL
    UNION
    SELECT 'experienceWordCount', id FROM vacancies WHERE experience IS NOT NULL AND experience.name IS NULL
    UNION
    SELECT 'skillWordCount', id FROM (SELECT id, unnest(key_skills).name AS skill FROM vacancies) WHERE skill IS NULL
)
SELECT 'all' AS run, stat, 0 AS rank, NULL::VARCHAR AS keyword, NULL::DOUBLE AS count, count(*) AS bad_vacancies
FROM faults GROUP BY stat
UNION ALL
SELECT 'all', *, 0 FROM stats_vacancies WHERE rank <= 50 AND stat NOT IN (SELECT stat FROM faults)
UNION ALL
SELECT 'clean', *, 0 FROM stats_well_labelled WHERE rank <= 50
