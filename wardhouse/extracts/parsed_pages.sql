-- Each landed page with its items, which are null if the page is unusable.
SELECT fetch_id, account_id, run_no, page_no, page -> '$.total_itens' AS total,
    CASE WHEN json_type(page, '$.data') = 'ARRAY' THEN json_extract(page, '$.data[*]') END AS items
FROM (SELECT *, TRY_CAST(body AS JSON) AS page FROM ticket_pages)
