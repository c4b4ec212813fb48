WITH exams AS (
    SELECT modalidade, data AS opens,
        if(dt_primeira_assinatura::DATE < data, data, dt_primeira_assinatura::DATE) AS closes
    FROM ${teleradiology_production}
),
calendar AS (
    SELECT unnest(generate_series(DATE '2019-01-01', DATE '2022-12-31', INTERVAL 1 DAY))::DATE
        AS backlog_date
)
SELECT modalidade, backlog_date, count(*) FILTER (opens = backlog_date) AS opened,
    count(*) FILTER (closes = backlog_date) AS closed,
    count(*) FILTER (opens <= backlog_date AND (closes IS NULL OR closes > backlog_date)) AS backlog
FROM exams, calendar
GROUP BY ALL
