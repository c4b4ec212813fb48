SELECT data_mes, role, staff, count(*) AS doses,
    coalesce(sum(nr_vl_particular), 0)::DECIMAL(28, 2) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY data_mes, role) AS dose_share
FROM ${vaccination_facts}
UNPIVOT INCLUDE NULLS (staff FOR role IN (ds_fun_marcacao AS booking, ds_fun_recepcao AS reception))
WHERE dt_data IS NOT NULL
GROUP BY data_mes, role, staff
