WITH judged AS (
    SELECT fetch_id, run_no, page_no, item_pos, NULL AS field_pos, idchamado AS id, absent
    FROM ${page_items}
    UNION ALL
    SELECT fetch_id, run_no, page_no, item_pos, field_pos, id, absent FROM ${custom_field_items}
)
SELECT fetch_id, run_no, page_no, item_pos::INTEGER AS item_pos, field_pos::INTEGER AS field_pos,
    if(absent = [], 'null_id', 'missing_keys') AS reason,
    nullif(array_to_string(list_sort(absent), ','), '') AS absent_keys
FROM judged
WHERE absent <> [] OR id IS NULL
UNION ALL
SELECT fetch_id, run_no, page_no, NULL, NULL, 'bad_page', NULL
FROM ${parsed_pages}
WHERE items IS NULL
