SELECT DISTINCT keyword, id
FROM (SELECT DISTINCT keyword, lower(keyword) AS term FROM searches)
JOIN (SELECT id, lower(name) AS title, lower(description) AS body FROM vacancy_updates)
    ON contains(title, term) OR contains(body, term)
WHERE id IS NOT NULL
