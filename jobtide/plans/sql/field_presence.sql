WITH counts AS (SELECT count(*) AS total, count(COLUMNS(* EXCLUDE (id))) FROM vacancies)
SELECT field, present, total, present / nullif(total, 0) * 100 AS share
FROM counts UNPIVOT (present FOR field IN (COLUMNS(* EXCLUDE (total))))
