-- uses: mentioned
SELECT day - back::INT AS window_start, skill, count(*) AS mentions
FROM (SELECT day, skill, unnest(range(7)) AS back FROM mentioned WHERE day IS NOT NULL)
GROUP BY ALL
