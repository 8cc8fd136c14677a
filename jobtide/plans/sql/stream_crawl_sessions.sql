WITH fetches AS (
    SELECT DISTINCT seq, search_id, date_from, make_timestamp(epoch_us(fetched_at)) AS moment FROM raw_pages
),
paused AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY search_id ORDER BY moment) + INTERVAL 5 MINUTE AS idle
    FROM fetches
),
numbered AS (
    SELECT *, count(*) FILTER (idle) OVER (PARTITION BY search_id ORDER BY moment) AS burst FROM paused
)
SELECT search_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS responses,
    min(date_from) AS first_day, max(date_from) AS last_day
FROM numbered
GROUP BY search_id, burst
