-- uses: skill_sets
SELECT skill, salary.currency AS currency, count(*) AS vacancies,
    min(pay) AS min_pay, median(pay) AS median_pay, avg(pay) AS mean_pay, max(pay) AS max_pay
FROM skill_sets JOIN postings USING (id)
WHERE pay IS NOT NULL AND salary.currency IS NOT NULL
GROUP BY ALL
