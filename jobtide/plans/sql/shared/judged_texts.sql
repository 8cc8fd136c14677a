-- Every distinct detail response and every dump line, with its status and its JSON.
WITH texts AS (
    SELECT DISTINCT 'detail' AS origin, seq AS position, body FROM raw_details
    UNION ALL
    SELECT 'dump', line_no, doc FROM vacancy_export
),
parsed AS (
    SELECT *, TRY_CAST(body AS JSON) AS j FROM texts
),
identified AS (
    SELECT *, coalesce(CASE WHEN origin = 'dump' THEN j ->> '_id' END, j ->> 'id') AS id_text
    FROM parsed
)
SELECT origin, position, body, j,
    CASE WHEN regexp_full_match(id_text, '-?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS id,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*(null)?[ \t\r\n]*') THEN 'no_body'
        WHEN json_type(j) IS DISTINCT FROM 'OBJECT'
            OR list_has_any(
                json_type(j, ['$.salary', '$.area', '$.experience', '$.schedule'])
                    || json_type(j, ['$.employment', '$.employer'])
                    || json_type(j, '$.key_skills[*]'),
                ['ARRAY', 'VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE'])
            OR json_type(j, '$.key_skills') NOT IN ('ARRAY', 'NULL')
            OR json_type(j, '$.salary.from') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
            OR json_type(j, '$.salary.to') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
            THEN 'corrupt'
        WHEN id IS NULL THEN 'no_id'
        ELSE 'usable'
    END AS status
FROM identified
