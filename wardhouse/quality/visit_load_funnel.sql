SELECT v.source_db, room.cd_pai AS company,
    CASE
        WHEN room.cd_item IS NULL THEN 'no_room'
        WHEN firm.cd_item IS NULL THEN 'no_company'
        WHEN NOT EXISTS (
            SELECT 1 FROM site_registry site
            WHERE site.source_db = v.source_db AND site.source_id = firm.cd_item
        ) THEN 'unregistered'
        WHEN doctor.cd_medico IS NULL THEN 'no_doctor'
        WHEN p.cd_paciente IS NULL THEN 'no_patient'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS visits, max(v.dt_data) AS latest_visit
FROM atendimentos v
LEFT JOIN medicos doctor USING (source_db, cd_medico)
LEFT JOIN pacientes p USING (source_db, run_no, cd_paciente)
LEFT JOIN cadastros room ON room.ds_tabela = 'salas'
    AND room.source_db = v.source_db AND room.cd_item = v.cd_sala
LEFT JOIN cadastros firm ON firm.ds_tabela = 'empresas'
    AND firm.source_db = v.source_db AND firm.cd_item = room.cd_pai
WHERE v.run_no = 2
GROUP BY 1, 2, 3
