SELECT date_trunc('hour', dt_log) AS hour_start, ds_table, ds_operation,
    sum(copies)::BIGINT AS received, count(*) AS distinct_events,
    count(ds_after) FILTER (ds_field = 'dt_assinado') AS signatures
FROM (SELECT *, count(*) AS copies FROM audit_log WHERE dt_log IS NOT NULL GROUP BY ALL)
GROUP BY ALL
