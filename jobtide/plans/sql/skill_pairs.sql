-- uses: pairs
SELECT *,
    together / (SELECT count(key_skills) FROM vacancies) * 100 AS share,
    together * (SELECT count(key_skills) FROM vacancies) / (vacancies_a * vacancies_b) AS lift
FROM pairs
