-- uses: mentioned
SELECT keyword, count(*) / (SELECT count(key_skills) FROM vacancies) * 100 AS count
FROM (SELECT unnest(string_split(skill, ' ')) AS keyword FROM mentioned)
WHERE keyword <> ''
GROUP BY keyword
