-- uses: last_details, accepted_hits
-- The vacancies of the default keyword and month.
SELECT * FROM last_details
WHERE id IN (
    SELECT id FROM accepted_hits
    WHERE keyword = 'developer' AND date_from BETWEEN DATE '2024-01-15' AND DATE '2024-02-14'
)
