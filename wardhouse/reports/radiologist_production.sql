SELECT doctor.cd_medico, doctor.ds_medico, date_trunc('month', x.dt_assinado)::DATE AS month_start,
    x.modalidade, count(*) FILTER (x.cd_medico = doctor.cd_medico) AS performed,
    count(*) FILTER (x.cd_revisor = doctor.cd_medico) AS reviewed,
    count(*) FILTER (x.cd_revisor = x.cd_medico) AS self_reviewed,
    count(DISTINCT x.dt_assinado::DATE) AS signing_days
FROM ${reported_exams} x
JOIN medicos doctor ON doctor.source_db = 'T' AND doctor.cd_medico IN (x.cd_medico, x.cd_revisor)
WHERE x.run_no = 2 AND x.dt_assinado IS NOT NULL
GROUP BY 1, 2, 3, 4
