-- uses: accepted
SELECT search_id, keyword, date_from, page, seq, item_count FROM accepted
