-- uses: last_updates
-- The vacancy table after the updates.
SELECT CASE WHEN id IN (SELECT id FROM vacancies) THEN 'replaced' ELSE 'inserted' END AS action, *
FROM last_updates
UNION ALL BY NAME
SELECT 'kept' AS action, * FROM vacancies WHERE id NOT IN (SELECT id FROM last_updates)
