-- uses: judged_texts
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
    count(*) AS responses,
    count(*) FILTER (status = 'usable') AS usable,
    count(*) FILTER (status = 'no_body') AS skipped,
    count(*) FILTER (status IN ('corrupt', 'no_id')) AS rejected
FROM (SELECT DISTINCT seq, fetched_at FROM raw_details)
JOIN judged_texts ON origin = 'detail' AND position = seq
GROUP BY hour_start
