-- uses: last_details, accepted_hits
SELECT keyword, id, count(DISTINCT search_id) AS searches, d.seq, d.name, d.created_at
FROM accepted_hits
JOIN searches USING (search_id, keyword)
JOIN last_details d USING (id)
WHERE date_from >= as_of - INTERVAL 1 MONTH AND date_from < as_of
GROUP BY ALL
