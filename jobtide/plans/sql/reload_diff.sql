-- uses: changes(reloaded)
SELECT id,
    CASE
        WHEN earlier IS NULL THEN 'added'
        WHEN later IS NULL THEN 'dropped'
        WHEN differing = '' THEN 'same'
        ELSE 'changed'
    END AS status,
    CASE WHEN status = 'changed' THEN differing END AS changed_fields
FROM changes_reloaded
