SELECT id, 'schedule' AS field, 1 AS bad_labels, NULL::INT AS first_position
FROM vacancies WHERE schedule IS NOT NULL AND schedule.name IS NULL
UNION ALL
SELECT id, 'experience', 1, NULL
FROM vacancies WHERE experience IS NOT NULL AND experience.name IS NULL
UNION ALL
SELECT id, 'key_skills', count(*)::INT, (min(place) - 1)::INT
FROM (SELECT id, generate_subscripts(key_skills, 1) AS place, unnest(key_skills).name AS skill FROM vacancies)
WHERE skill IS NULL
GROUP BY id
