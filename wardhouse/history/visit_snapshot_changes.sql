WITH cells AS (
    SELECT *
    FROM (
        SELECT source_db, cd_atendimento, run_no,
            COLUMNS(* EXCLUDE (source_db, cd_atendimento, run_no))::VARCHAR
        FROM atendimentos
    )
    UNPIVOT INCLUDE NULLS (
        text FOR name IN (COLUMNS(* EXCLUDE (source_db, cd_atendimento, run_no)))
    )
),
differences AS (
    SELECT source_db, cd_atendimento, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM cells a JOIN cells b USING (source_db, cd_atendimento, name)
    WHERE a.run_no = 1 AND b.run_no = 2 AND a.text IS DISTINCT FROM b.text
    GROUP BY ALL
)
SELECT source_db, cd_atendimento,
    CASE WHEN a.run_no IS NULL THEN 'inserted' WHEN b.run_no IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_kind,
    changed_columns, a.ds_status AS old_status, b.ds_status AS new_status
FROM (FROM atendimentos WHERE run_no = 1) a
FULL JOIN (FROM atendimentos WHERE run_no = 2) b USING (source_db, cd_atendimento)
LEFT JOIN differences USING (source_db, cd_atendimento)
WHERE change_kind <> 'updated' OR changed_columns IS NOT NULL
