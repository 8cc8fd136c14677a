-- Each distinct update beside the one before it.
SELECT id, seq, lag(u) OVER (PARTITION BY id ORDER BY seq) AS earlier, u AS later
FROM (SELECT DISTINCT * FROM vacancy_updates WHERE id IS NOT NULL) u
