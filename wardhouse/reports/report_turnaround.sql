SELECT empresa, modalidade, date_trunc('month', data)::DATE AS month_start, count(*) AS exams,
    count(*) FILTER (turnaround >= 0) AS measured,
    count(*) FILTER (turnaround BETWEEN 0 AND 1440) AS within_24h,
    quantile_cont(turnaround, 0.5) FILTER (turnaround >= 0) AS median_minutes,
    quantile_cont(turnaround, 0.9) FILTER (turnaround >= 0) AS p90_minutes,
    avg(integration) FILTER (integration >= 0) AS mean_integration_minutes
FROM (
    SELECT *, epoch(dt_primeira_assinatura - dthora_pedido_cliente) / 60 AS turnaround,
        epoch(dthora_integracao_tele - dthora_pedido_cliente) / 60 AS integration
    FROM ${teleradiology_production}
)
GROUP BY ALL
