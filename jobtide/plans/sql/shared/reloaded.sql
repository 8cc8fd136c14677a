-- uses: last_details
-- Each stored record beside its freshly fetched one.
SELECT id, earlier, later
FROM (SELECT id, v AS earlier FROM vacancies v)
FULL JOIN (SELECT id, d AS later FROM last_details d) USING (id)
