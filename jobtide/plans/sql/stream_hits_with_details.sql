-- uses: hits, details
WITH answers AS (SELECT DISTINCT seq, id, name, fetched_at FROM details JOIN raw_details USING (seq))
SELECT h.seq AS page_seq, h.id, a.seq AS detail_seq, a.name
FROM hits h
LEFT JOIN answers a
    ON a.id = h.id AND epoch_us(a.fetched_at) - epoch_us(h.fetched_at) BETWEEN 0 AND 600000000
QUALIFY row_number() OVER (PARTITION BY h.seq, h.id ORDER BY a.seq DESC) = 1
