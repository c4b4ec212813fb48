SELECT data_mes, ds_procedimento, count(*) AS doses, count(DISTINCT cd_paciente) AS patients,
    coalesce(sum(nr_vl_particular), 0)::DECIMAL(28, 2) AS revenue,
    (sum(count(*)) OVER (PARTITION BY ds_procedimento ORDER BY data_mes))::BIGINT AS doses_to_date
FROM ${vaccination_facts}
WHERE dt_data IS NOT NULL
GROUP BY data_mes, ds_procedimento
