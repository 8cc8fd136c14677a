-- uses: hits
WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS size
    FROM (SELECT DISTINCT keyword, id FROM hits)
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.size AS size_a, b.size AS size_b,
    count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM found a JOIN found b ON a.id = b.id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.size, b.size
