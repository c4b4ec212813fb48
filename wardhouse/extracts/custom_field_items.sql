-- Each custom field of an accepted ticket, with the field keys that it lacks.
SELECT *, field ->> '$.id' AS id,
    list_filter(['id', 'label', 'value'],
        lambda name: NOT list_contains(coalesce(json_keys(field), []), name)) AS absent
FROM (
    SELECT fetch_id, run_no, page_no, item_pos, idchamado,
        generate_subscripts(json_extract(item, '$.campospersonalizados[*]'), 1) - 1 AS field_pos,
        unnest(json_extract(item, '$.campospersonalizados[*]')) AS field
    FROM ${page_items}
    WHERE absent = [] AND idchamado IS NOT NULL
)
