SELECT cd_empresa, cd_exame, cd_atendimento, v.dt_data,
    CASE WHEN p.cd_paciente IS NOT NULL THEN 'no_doctor'
        WHEN doctor.cd_medico IS NOT NULL THEN 'no_patient' ELSE 'both' END AS reason,
    (coalesce(nr_vl_particular, 0) + coalesce(nr_vl_convenio, 0))::DECIMAL(28, 2) AS billed
FROM ${exam_facts}
ANTI JOIN ${visit_facts} USING (cd_empresa, cd_atendimento)
JOIN ${site_visits} v USING (cd_empresa, cd_atendimento)
LEFT JOIN medicos doctor USING (source_db, cd_medico)
LEFT JOIN pacientes p USING (source_db, run_no, cd_paciente)
WHERE v.run_no = 2
