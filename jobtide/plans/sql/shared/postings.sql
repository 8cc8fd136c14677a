-- The vacancies with their posting day and their pay, either of which can be null.
SELECT *,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN TRY_CAST(created_at[:10] AS DATE) END AS day,
    list_avg([bound::DOUBLE FOR bound IN [salary."from", salary."to"] IF bound > 0]) AS pay
FROM vacancies
