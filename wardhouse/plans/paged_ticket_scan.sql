WITH responses AS (
    SELECT * FROM ${parsed_pages}
    WHERE items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, run_no, page_no ORDER BY fetch_id) = 1
),
listings AS (
    SELECT account_id, run_no,
        CASE WHEN regexp_full_match(total::VARCHAR, '[0-9]+')
            THEN (TRY_CAST(total AS BIGINT) + 49) // 50 END
            AS page_count
    FROM (SELECT DISTINCT account_id, run_no, 1 AS page_no FROM ticket_pages)
    LEFT JOIN responses USING (account_id, run_no, page_no)
)
SELECT account_id, run_no, page_no, page_count,
    CASE WHEN fetch_id IS NOT NULL THEN 'read' WHEN came THEN 'broken' ELSE 'missing' END
        AS outcome,
    fetch_id, len(items)::INTEGER AS item_count
FROM (SELECT *, unnest(generate_series(1, page_count))::INTEGER AS page_no FROM listings)
LEFT JOIN responses USING (account_id, run_no, page_no)
LEFT JOIN (SELECT DISTINCT account_id, run_no, page_no, true AS came FROM ticket_pages)
    USING (account_id, run_no, page_no)
UNION ALL
SELECT account_id, run_no, 1, NULL, 'unplanned', NULL, NULL FROM listings WHERE page_count IS NULL
