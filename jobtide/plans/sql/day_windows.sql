-- uses: windows
SELECT *, (row_number() OVER (PARTITION BY search_id ORDER BY date_from) - 1)::INT AS delay_minutes
FROM windows
