-- uses: mentioned
WITH spelled AS (
    SELECT skill AS spelling, count(*) AS uses,
        trim(regexp_replace(lower(skill), '[ \t\n\r\x{a0}]+', ' ', 'g'), ' ') AS folded
    FROM mentioned
    GROUP BY skill
)
SELECT folded AS skill, first(spelling ORDER BY uses DESC, spelling) AS spelling,
    count(*) AS spellings, sum(uses)::BIGINT AS mentions,
    mentions / (SELECT count(key_skills) FROM vacancies) * 100 AS share
FROM spelled
WHERE folded <> ''
GROUP BY folded
