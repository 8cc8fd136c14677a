-- uses: judged_texts
-- The usable texts as vacancy records.
SELECT origin, position, id,
    j ->> 'name' AS name,
    from_json(j -> 'salary', '{"from": "BIGINT", "to": "BIGINT", "currency": "VARCHAR"}') AS salary,
    CASE WHEN json_type(j, '$.area') = 'OBJECT' THEN {
        'id': coalesce(CASE WHEN origin = 'dump' THEN j ->> '$.area._id' END, j ->> '$.area.id'),
        'name': (j ->> '$.area.name'),
        'url': (j ->> '$.area.url')
    } END AS area,
    CASE WHEN json_type(j, '$.experience') = 'OBJECT' THEN {
        'id': coalesce(CASE WHEN origin = 'dump' THEN j ->> '$.experience._id' END, j ->> '$.experience.id'),
        'name': (j ->> '$.experience.name')
    } END AS experience,
    CASE WHEN json_type(j, '$.schedule') = 'OBJECT' THEN {
        'id': coalesce(CASE WHEN origin = 'dump' THEN j ->> '$.schedule._id' END, j ->> '$.schedule.id'),
        'name': (j ->> '$.schedule.name')
    } END AS schedule,
    CASE WHEN json_type(j, '$.employment') = 'OBJECT' THEN {
        'id': coalesce(CASE WHEN origin = 'dump' THEN j ->> '$.employment._id' END, j ->> '$.employment.id'),
        'name': (j ->> '$.employment.name')
    } END AS employment,
    j ->> 'description' AS description,
    from_json(j -> 'key_skills', '[{"name": "VARCHAR"}]') AS key_skills,
    CASE WHEN json_type(j, '$.employer') = 'OBJECT' THEN {
        'id': coalesce(CASE WHEN origin = 'dump' THEN j ->> '$.employer._id' END, j ->> '$.employer.id'),
        'name': (j ->> '$.employer.name'),
        'url': (j ->> '$.employer.url')
    } END AS employer,
    j ->> 'created_at' AS created_at
FROM judged_texts
WHERE status = 'usable'
