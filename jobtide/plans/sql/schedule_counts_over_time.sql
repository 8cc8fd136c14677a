WITH standing AS (
    SELECT stamp::DATE AS day, schedule.name AS keyword
    FROM generate_series(DATE '2023-12-01', DATE '2024-03-31', INTERVAL 1 DAY) AS days(stamp)
    JOIN vacancy_updates ON epoch_us(fetched_at) < epoch_us(stamp + INTERVAL 1 DAY)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stamp, id ORDER BY seq DESC) = 1
)
SELECT day, keyword, count(*) AS count FROM standing WHERE keyword IS NOT NULL GROUP BY ALL
