-- uses: postings
-- The vacancies that do not repeat one of the 30 days before.
SELECT * FROM postings later
WHERE NOT EXISTS (
    SELECT 1 FROM postings earlier
    WHERE earlier.employer.id = later.employer.id
        AND earlier.area.id = later.area.id
        AND earlier.name = later.name
        AND later.day - earlier.day BETWEEN 0 AND 30
        AND (earlier.day < later.day OR earlier.id < later.id)
)
