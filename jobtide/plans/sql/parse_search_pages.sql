-- uses: search_pages
SELECT seq, search_id, date_from, page, status, echoed_page, pages, found, item_count,
    CASE WHEN ids IS NOT NULL THEN coalesce(list_aggregate(ids, 'string_agg', ','), '') END AS ids
FROM search_pages
