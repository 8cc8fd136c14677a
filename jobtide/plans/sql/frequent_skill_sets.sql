-- uses: skill_sets
WITH RECURSIVE held AS (
    SELECT DISTINCT id, []::VARCHAR[] AS members FROM skill_sets
    UNION ALL
    SELECT id, list_append(members, skill)
    FROM held JOIN skill_sets USING (id)
    WHERE len(members) = 0 OR skill > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, skill)
        >= greatest(10, (SELECT count(key_skills) / 500 FROM vacancies))
)
SELECT array_to_string(members, '|') AS skills, len(members)::INT AS size, count(*) AS vacancies,
    count(*) / (SELECT count(key_skills) FROM vacancies) * 100 AS share
FROM held
WHERE len(members) >= 2
GROUP BY members
