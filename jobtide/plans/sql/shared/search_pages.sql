-- Every distinct search response, decoded.
WITH parsed AS (
    SELECT *, TRY_CAST(body AS JSON) AS j FROM (SELECT DISTINCT * FROM raw_pages)
),
judged AS (
    SELECT * EXCLUDE (body, j),
        CASE
            WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*(null)?[ \t\r\n]*') THEN 'no_body'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT'
                OR json_type(j, '$.items') NOT IN ('ARRAY', 'NULL')
                OR NOT list_has_all(['OBJECT', 'NULL'], json_type(j, '$.items[*]'))
                OR list_has_any(
                    json_type(j, ['$.page', '$.pages', '$.found']),
                    ['OBJECT', 'ARRAY', 'VARCHAR', 'BOOLEAN', 'DOUBLE'])
                THEN 'corrupt'
            WHEN json_type(j, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items'
            WHEN json_array_length(j, '$.items') = 0 THEN 'empty'
            ELSE 'full'
        END AS status,
        CASE WHEN status NOT IN ('no_body', 'corrupt') THEN from_json(
            j, '{"items": [{"id": "VARCHAR"}], "page": "INT", "pages": "INT", "found": "INT"}'
        ) END AS decoded
    FROM parsed
)
SELECT * EXCLUDE (decoded),
    decoded.page AS echoed_page,
    decoded.pages AS pages,
    decoded.found AS found,
    len(decoded.items)::INT AS item_count,
    [
        CASE WHEN regexp_full_match(item.id, '-?[0-9]+') THEN TRY_CAST(item.id AS BIGINT) END
        FOR item IN decoded.items
    ] AS ids
FROM judged
