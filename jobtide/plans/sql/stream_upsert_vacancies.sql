-- uses: flat(merged)
SELECT id, seq, name, salary_from, experience_name, schedule_name, skill_count, skills, employer_id,
    created_at
FROM flat_merged
