WITH RECURSIVE accounts AS (
    SELECT employer.id AS account, count(*) AS postings
    FROM vacancies WHERE employer.id IS NOT NULL GROUP BY ALL
),
names AS (
    SELECT DISTINCT employer.id AS account, nullif(trim(lower(employer.name), ' '), '') AS used
    FROM vacancies WHERE employer.id IS NOT NULL
),
reach AS (
    SELECT account AS employer_id, account AS reached FROM accounts
    UNION
    SELECT employer_id, there.account
    FROM reach JOIN names here ON here.account = reached JOIN names there ON there.used = here.used
)
SELECT employer_id, min(reached) AS group_id, count(*) AS group_size,
    sum(postings)::BIGINT AS group_vacancies
FROM reach JOIN accounts ON account = reached
GROUP BY employer_id
