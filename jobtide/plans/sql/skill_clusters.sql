-- uses: pairs
WITH RECURSIVE links AS (
    SELECT unnest([skill_a, skill_b]) AS here, unnest([skill_b, skill_a]) AS there
    FROM pairs
    WHERE together >= 3 AND 4 * together >= vacancies_a + vacancies_b - together
),
counts AS (SELECT skill, count(*) AS postings FROM skill_sets GROUP BY skill),
reach AS (
    SELECT skill, skill AS reached FROM counts
    UNION
    SELECT skill, there FROM reach JOIN links ON reached = here
)
SELECT skill, min(reached) AS cluster, count(*) AS cluster_size, postings AS vacancies
FROM reach JOIN counts USING (skill)
GROUP BY skill, postings
