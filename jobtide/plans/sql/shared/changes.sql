-- Adds the fields in which the records in the columns earlier and later differ.
SELECT *, concat_ws(',',
    CASE WHEN earlier.name IS DISTINCT FROM later.name THEN 'name' END,
    CASE WHEN earlier.salary IS DISTINCT FROM later.salary THEN 'salary' END,
    CASE WHEN earlier.area IS DISTINCT FROM later.area THEN 'area' END,
    CASE WHEN earlier.experience IS DISTINCT FROM later.experience THEN 'experience' END,
    CASE WHEN earlier.schedule IS DISTINCT FROM later.schedule THEN 'schedule' END,
    CASE WHEN earlier.employment IS DISTINCT FROM later.employment THEN 'employment' END,
    CASE WHEN earlier.description IS DISTINCT FROM later.description THEN 'description' END,
    CASE WHEN earlier.key_skills IS DISTINCT FROM later.key_skills THEN 'key_skills' END,
    CASE WHEN earlier.employer IS DISTINCT FROM later.employer THEN 'employer' END,
    CASE WHEN earlier.created_at IS DISTINCT FROM later.created_at THEN 'created_at' END
) AS differing
FROM $source
