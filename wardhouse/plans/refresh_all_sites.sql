WITH extracted AS (
    SELECT target, run_no, cd_empresa, list(id) AS ids FROM ${site_keys} GROUP BY ALL
),
loads AS (
    SELECT run_no, cd_empresa, target, clear_first, coalesce(ids, []) AS incoming,
        coalesce(if(
            clear_first,
            last(ids IGNORE NULLS) OVER earlier,
            list_distinct(flatten(list(ids) OVER earlier))
        ), []) AS held
    FROM (SELECT DISTINCT run_no FROM atendimentos)
    CROSS JOIN (SELECT warehouse_id AS cd_empresa, clear_first FROM site_registry)
    CROSS JOIN (SELECT unnest(['atendimentos', 'exames', 'pacientes']) AS target)
    LEFT JOIN extracted USING (target, run_no, cd_empresa)
    WINDOW earlier AS (
        PARTITION BY target, cd_empresa ORDER BY run_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
outcomes AS (
    SELECT *,
        CASE WHEN incoming = [] THEN 'kept' WHEN clear_first THEN 'replaced' ELSE 'merged' END
            AS load_action,
        if(load_action = 'replaced', incoming, list_distinct(held || incoming)) AS result
    FROM loads
)
SELECT run_no, cd_empresa, target, load_action, len(incoming) AS extracted,
    len(incoming) - len(list_intersect(incoming, held)) AS inserted,
    len(list_intersect(incoming, held)) AS matched,
    len(held) - len(list_intersect(result, held)) AS removed,
    len(result) AS stored_rows
FROM outcomes
