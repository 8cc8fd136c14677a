-- uses: mentioned
WITH matches AS (
    SELECT search_id, id
    FROM searches JOIN postings ON day >= (as_of - INTERVAL 1 MONTH)::DATE AND day < as_of
    WHERE contains(lower(name), lower(keyword)) OR contains(lower(description), lower(keyword))
),
totals AS (SELECT search_id, count(*) AS matched FROM matches GROUP BY search_id),
leaders AS (
    SELECT search_id, skill, count(*) AS mentions
    FROM matches JOIN mentioned USING (id)
    GROUP BY search_id, skill
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY mentions DESC, skill) = 1
)
SELECT search_id, keyword, coalesce(matched, 0) AS vacancies, skill AS top_skill,
    coalesce(mentions, 0) AS top_mentions
FROM searches LEFT JOIN totals USING (search_id) LEFT JOIN leaders USING (search_id)
