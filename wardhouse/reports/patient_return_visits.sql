SELECT *, row_number() OVER in_order AS visit_no,
    lag(cd_atendimento) OVER in_order AS previous_visit,
    (dt_data - lag(dt_data) OVER in_order)::INTEGER AS days_since_previous,
    count(*) OVER (
        PARTITION BY cd_empresa, cd_paciente ORDER BY dt_data
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS visits_prior_30_days
FROM ${attended_visits}
WINDOW in_order AS (PARTITION BY cd_empresa, cd_paciente ORDER BY dt_data, cd_atendimento)
