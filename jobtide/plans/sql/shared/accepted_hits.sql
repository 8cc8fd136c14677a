-- uses: hits, accepted
-- The hits on the pages that count.
SELECT * FROM hits WHERE seq IN (SELECT seq FROM accepted)
