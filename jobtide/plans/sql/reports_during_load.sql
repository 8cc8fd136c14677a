-- uses: stats(before_february), stats(before_march), stats(last_details)
SELECT 1 AS delivery, * FROM stats_before_february WHERE rank <= 50
UNION ALL
SELECT 2, * FROM stats_before_march WHERE rank <= 50
UNION ALL
SELECT 3, * FROM stats_last_details WHERE rank <= 50
