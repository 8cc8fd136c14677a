-- The last update of each vacancy.
SELECT * EXCLUDE (fetched_at)
FROM vacancy_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
