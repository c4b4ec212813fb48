WITH changes AS (
    SELECT *,
        dt_log > lag(dt_log) OVER (PARTITION BY ds_table, cd_key ORDER BY dt_log)
            + INTERVAL 30 MINUTES AS after_pause
    FROM audit_log
    WHERE ds_table IS NOT NULL AND cd_key IS NOT NULL AND dt_log IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY ds_table, cd_key ORDER BY dt_log) AS pauses
    FROM changes
)
SELECT ds_table, cd_key, min(dt_log) AS session_start, max(dt_log) AS session_end,
    count(*) AS log_rows, count(ds_after) FILTER (ds_field = 'dt_assinado') > 0 AS signed
FROM numbered
GROUP BY ds_table, cd_key, pauses
