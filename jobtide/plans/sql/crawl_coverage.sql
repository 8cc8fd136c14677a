-- uses: accepted_hits, details
SELECT p.search_id, p.keyword, p.date_from,
    count(DISTINCT p.page) AS saved_pages,
    count(DISTINCT p.page) FILTER (p.seq IN (SELECT seq FROM accepted)) AS accepted_pages,
    max(p.found) FILTER (p.page = 0) AS found,
    count(DISTINCT h.id) AS listed,
    count(DISTINCT h.id) FILTER (h.id IN (SELECT id FROM details)) AS loaded
FROM last_pages p LEFT JOIN accepted_hits h ON h.seq = p.seq
GROUP BY p.search_id, p.keyword, p.date_from
