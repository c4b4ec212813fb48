SELECT cd_paciente, ds_procedimento, dt_data, count(*) AS billed_rows,
    (row_number() OVER course)::INTEGER AS dose_no,
    (dt_data - lag(dt_data) OVER course)::INTEGER AS days_since_previous,
    lead(dt_data) OVER course AS next_dose_date
FROM ${vaccination_facts}
WHERE dt_data IS NOT NULL AND ds_procedimento IS NOT NULL
GROUP BY cd_paciente, ds_procedimento, dt_data
WINDOW course AS (PARTITION BY cd_paciente, ds_procedimento ORDER BY dt_data)
