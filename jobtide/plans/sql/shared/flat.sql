-- A table of vacancies with its nested fields spread into plain columns.
SELECT id,
    * EXCLUDE (
        id, name, salary, area, experience, schedule, employment, description, key_skills, employer,
        created_at
    ),
    name,
    salary."from" AS salary_from, salary."to" AS salary_to, salary.currency AS salary_currency,
    area.id AS area_id, area.name AS area_name, area.url AS area_url,
    experience.id AS experience_id, experience.name AS experience_name,
    schedule.id AS schedule_id, schedule.name AS schedule_name,
    employment.id AS employment_id, employment.name AS employment_name,
    description,
    len(key_skills)::INT AS skill_count,
    CASE WHEN key_skills IS NOT NULL
        THEN coalesce(list_aggregate([entry.name FOR entry IN key_skills], 'string_agg', '|'), '')
    END AS skills,
    employer.id AS employer_id, employer.name AS employer_name, employer.url AS employer_url,
    created_at
FROM $source
