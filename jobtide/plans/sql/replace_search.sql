-- uses: last_details, accepted_hits
SELECT id, seq, name, schedule.name AS schedule_name, created_at
FROM last_details
WHERE id IN (
    SELECT id FROM accepted_hits
    WHERE keyword = 'analyst' AND date_from BETWEEN DATE '2024-01-29' AND DATE '2024-02-28'
)
