-- uses: mentioned
WITH volumes AS (
    SELECT employer.id AS employer_id,
        first(employer.name ORDER BY id DESC) FILTER (employer.name IS NOT NULL) AS employer_name,
        count(*) AS postings, count(DISTINCT area.id) AS areas
    FROM vacancies
    WHERE employer.id IS NOT NULL
    GROUP BY employer.id
),
by_skill AS (
    SELECT employer_id, count(*) AS skills, first(skill ORDER BY uses DESC, skill) AS top_skill
    FROM (SELECT employer.id AS employer_id, skill, count(*) AS uses FROM mentioned GROUP BY ALL)
    GROUP BY employer_id
),
by_schedule AS (
    SELECT employer_id, first(label ORDER BY uses DESC, label) AS top_schedule
    FROM (
        SELECT employer.id AS employer_id, schedule.name AS label, count(*) AS uses
        FROM vacancies GROUP BY ALL
    )
    WHERE label IS NOT NULL
    GROUP BY employer_id
)
SELECT employer_id, employer_name, postings AS vacancies, areas, coalesce(skills, 0) AS skills,
    top_skill, top_schedule
FROM volumes LEFT JOIN by_skill USING (employer_id) LEFT JOIN by_schedule USING (employer_id)
