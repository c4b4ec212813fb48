-- When each record was first logged as an inserted visit, and at how many different times.
SELECT cd_key, min(dt_log) AS first_at, count(DISTINCT dt_log) AS times
FROM audit_log
WHERE ds_table = 'atendimentos' AND ds_operation = 'INSERT'
GROUP BY cd_key
