-- uses: postings
-- One row per mention of a skill.
SELECT * FROM (
    SELECT * EXCLUDE (description, key_skills),
        (generate_subscripts(key_skills, 1) - 1)::INT AS position, unnest(key_skills).name AS skill
    FROM postings
)
WHERE skill IS NOT NULL
