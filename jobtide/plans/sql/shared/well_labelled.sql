-- The vacancies that no strict report would fail on.
SELECT * FROM vacancies
WHERE (schedule IS NULL OR schedule.name IS NOT NULL)
    AND (experience IS NULL OR experience.name IS NOT NULL)
    AND id NOT IN (SELECT id FROM (SELECT id, unnest(key_skills).name AS skill FROM vacancies) WHERE skill IS NULL)
