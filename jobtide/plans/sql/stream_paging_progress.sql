-- uses: accepted
SELECT p.search_id, p.keyword, p.date_from, count(a.seq) AS accepted_pages,
    coalesce(sum(a.item_count), 0)::BIGINT AS items, count(*) - count(a.seq) AS held_pages
FROM last_pages p LEFT JOIN accepted a ON a.seq = p.seq
GROUP BY ALL
