-- Every day of every search's trailing month.
SELECT search_id, as_of - back::INT AS date_from, date_from + 1 AS date_to, keyword
FROM (SELECT *, unnest(range(1, 32)) AS back FROM searches)
WHERE date_from >= as_of - INTERVAL 1 MONTH
