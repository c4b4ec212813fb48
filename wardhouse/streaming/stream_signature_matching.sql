SELECT cd_laudo, dt_assinado, min(dt_log) AS logged_at, count(DISTINCT dt_log) AS log_times
FROM laudos_assinados
LEFT JOIN audit_log
    ON cd_key = cd_laudo AND ds_field = 'dt_assinado' AND ds_after IS NOT NULL
    AND dt_log BETWEEN dt_assinado AND dt_assinado + INTERVAL 60 SECONDS
WHERE cd_laudo IS NOT NULL AND dt_assinado IS NOT NULL
GROUP BY ALL
