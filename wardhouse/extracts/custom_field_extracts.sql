-- The custom field extract of every run.
SELECT id, idchamado, field ->> '$.label' AS label, field ->> '$.value' AS value, run_no
FROM ${custom_field_items}
WHERE absent = [] AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_no, idchamado, id ORDER BY fetch_id, item_pos, field_pos) = 1
