WITH statuses AS (
    SELECT cd_key, dt_log, max(ds_after) AS status_code
    FROM audit_log
    WHERE ds_table = 'atendimentos' AND ds_field = 'ds_status'
        AND cd_key IS NOT NULL AND dt_log IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM statuses
    WINDOW by_time AS (PARTITION BY cd_key ORDER BY dt_log)
    QUALIFY row_number() OVER by_time = 1
        OR status_code IS DISTINCT FROM lag(status_code) OVER by_time
)
SELECT cd_key AS cd_atendimento, row_number() OVER visit AS period_no, status_code,
    dt_log AS valid_from, lead(dt_log) OVER visit AS valid_to
FROM changes
WINDOW visit AS (PARTITION BY cd_key ORDER BY dt_log)
