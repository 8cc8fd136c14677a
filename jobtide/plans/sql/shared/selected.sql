-- uses: postings
-- The stored vacancies of the default keyword and month.
SELECT * FROM postings
WHERE (contains(lower(name), 'developer') OR contains(lower(description), 'developer'))
    AND day BETWEEN DATE '2024-01-15' AND DATE '2024-02-14'
