SELECT cd_exame, (row_number() OVER by_time)::INTEGER AS version_no,
    (count(*) OVER (PARTITION BY cd_exame))::INTEGER AS versions, signing.dt_assinado,
    epoch(signing.dt_assinado - lag(signing.dt_assinado) OVER by_time) / 60
        AS minutes_since_previous,
    nr_controle AS protocolo, ds_medico AS medico_executante
FROM ${reported_exams}
LEFT JOIN (SELECT DISTINCT * FROM laudos_assinados) signing ON cd_laudo = cd_exame
WHERE run_no = 2
WINDOW by_time AS (PARTITION BY cd_exame ORDER BY signing.dt_assinado NULLS LAST)
