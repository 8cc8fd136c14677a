SELECT keyword, id, name,
    coalesce(contains(lower(name), lower(keyword)), false) AS in_name,
    coalesce(contains(lower(description), lower(keyword)), false) AS in_description
FROM (
    SELECT *, unnest(['developer', 'РАЗРАБОТЧИК', 'R&D', '++', '100%']) AS keyword FROM vacancies
)
WHERE in_name OR in_description
