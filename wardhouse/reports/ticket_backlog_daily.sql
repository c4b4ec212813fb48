WITH tickets AS (
    SELECT departamento, data_criacao::DATE AS opens,
        if(dataencerramento < data_criacao, data_criacao, dataencerramento)::DATE AS closes
    FROM ${typed_tickets}
    JOIN (SELECT idchamado, departamento FROM ${helpdesk_tickets}) USING (idchamado)
    WHERE data_criacao IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(opens), max(greatest(opens, closes)), INTERVAL 1 DAY))::DATE
        AS backlog_date
    FROM tickets
)
SELECT departamento, backlog_date, count(*) FILTER (opens = backlog_date) AS opened,
    count(*) FILTER (closes = backlog_date) AS closed,
    count(*) FILTER (opens <= backlog_date AND (closes IS NULL OR closes > backlog_date)) AS backlog
FROM tickets, calendar
GROUP BY ALL
