-- uses: postings
WITH medians AS (SELECT salary.currency AS code, median(pay) AS median_pay FROM postings GROUP BY ALL)
SELECT id, salary."from" AS salary_from, salary."to" AS salary_to, salary.currency AS currency,
    median_pay,
    CASE
        WHEN salary_from <= 0 OR salary_to <= 0 THEN 'not_positive'
        WHEN salary_from > salary_to THEN 'swapped'
        WHEN pay IS NOT NULL AND currency IS NULL THEN 'no_currency'
        WHEN pay * 30 < median_pay THEN 'too_low'
        WHEN pay > median_pay * 30 THEN 'too_high'
    END AS problem
FROM postings LEFT JOIN medians ON code = salary.currency
WHERE problem IS NOT NULL
