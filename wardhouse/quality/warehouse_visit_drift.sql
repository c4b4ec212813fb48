WITH atendimentos AS (SELECT * FROM main.atendimentos WHERE run_no IN (1, 2)),
cells AS (
    SELECT *
    FROM (
        SELECT side, cd_empresa, cd_atendimento,
            COLUMNS(* EXCLUDE (side, cd_empresa, cd_atendimento))::VARCHAR
        FROM (
            SELECT 'held' AS side, * FROM ${load_site_visits}
            UNION ALL
            SELECT 'fresh', * FROM ${visit_facts}
        )
    )
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (side, cd_empresa, cd_atendimento))))
)
SELECT cd_empresa, cd_atendimento, if(count(fresh.side) = 0, 'gone', 'stale') AS drift,
    string_agg(fresh.name, ',' ORDER BY fresh.name) FILTER (held.text IS DISTINCT FROM fresh.text)
        AS stale_columns,
    max(held.text) FILTER (held.name = 'ds_status') AS stored_status,
    max(fresh.text) FILTER (held.name = 'ds_status') AS current_status
FROM (FROM cells WHERE side = 'held') held
LEFT JOIN (FROM cells WHERE side = 'fresh') fresh USING (cd_empresa, cd_atendimento, name)
GROUP BY 1, 2
HAVING drift = 'gone' OR stale_columns IS NOT NULL
