SELECT cd_empresa, month_start, stage, count(*) AS visits, avg(seconds / 60) AS mean_minutes,
    quantile_cont(seconds / 60, 0.5) AS median_minutes,
    quantile_cont(seconds / 60, 0.9) AS p90_minutes
FROM (
    SELECT cd_empresa, date_trunc('month', dt_data)::DATE AS month_start,
        epoch(dt_hora_ficha - dt_hora_entrada) AS reception,
        epoch(dt_hora_sala01 - dt_hora_ficha) AS wait,
        epoch(dt_hora_sala10 - dt_hora_sala00) AS preparation,
        epoch(dt_hora_sala02 - dt_hora_sala01) AS exam,
        epoch(dt_hora_saida - dt_hora_entrada) AS stay
    FROM ${site_visits}
    WHERE run_no = 2 AND dt_data IS NOT NULL
)
UNPIVOT (seconds FOR stage IN (reception, wait, preparation, exam, stay))
WHERE seconds >= 0
GROUP BY ALL
