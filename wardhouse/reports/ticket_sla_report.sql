SELECT departamento, date_trunc('month', data_criacao)::DATE AS month_start, count(*) AS tickets,
    count(dataencerramento) AS closed,
    avg(sla_inicializacao_cumprido::INTEGER) AS start_met_rate,
    avg(sla_deadline_cumprido::INTEGER) AS deadline_met_rate,
    median(epoch(dataprimeiraresposta - data_criacao) / 60)
        FILTER (dataprimeiraresposta >= data_criacao) AS median_response_minutes,
    avg(avaliadoatendimento) AS mean_rating
FROM ${typed_tickets}
JOIN (SELECT idchamado, departamento FROM ${helpdesk_tickets}) USING (idchamado)
GROUP BY 1, 2
