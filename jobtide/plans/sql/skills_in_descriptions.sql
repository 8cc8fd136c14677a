-- uses: mentioned
-- chr(1) marks where a term may start and chr(2) where it may end: beside anything but a letter or digit.
WITH listings AS (SELECT DISTINCT id, trim(lower(skill), ' ') AS term FROM mentioned),
terms AS (SELECT term, count(*) AS listed FROM listings WHERE term <> '' GROUP BY term HAVING listed >= 5),
marked AS MATERIALIZED (
    SELECT id, plain,
        chr(1) || regexp_replace(plain, '([^\pL\p{Nd}])', chr(2) || '\1' || chr(1), 'g') || chr(2) AS edges
    FROM (SELECT id, lower(description) AS plain FROM vacancies UNION ALL SELECT NULL, term FROM terms)
),
named AS (
    SELECT body.id, word.plain AS term
    FROM marked body JOIN marked word ON contains(body.edges, word.edges)
    WHERE body.id IS NOT NULL AND word.id IS NULL
)
SELECT terms.term, listed, count(named.id) AS described,
    count(named.id) - count(listings.id) AS described_only
FROM terms
LEFT JOIN named ON named.term = terms.term
LEFT JOIN listings ON listings.term = named.term AND listings.id = named.id
GROUP BY terms.term, listed
