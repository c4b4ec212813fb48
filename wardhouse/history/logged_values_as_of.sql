SELECT ds_table, cd_key, ds_field, max(dt_log) AS changed_at,
    first(ds_after ORDER BY dt_log DESC, ds_after DESC NULLS LAST) AS ds_after,
    count(DISTINCT dt_log) AS change_times
FROM audit_log
WHERE dt_log <= TIMESTAMP '2022-07-01'
    AND ds_table IS NOT NULL AND cd_key IS NOT NULL AND ds_field IS NOT NULL
GROUP BY 1, 2, 3
