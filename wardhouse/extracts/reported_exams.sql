-- The exams of every run that count as teleradiology production, with their visit's columns.
SELECT v.*, e.cd_exame, e.cd_achado, e.dt_assinado, p.ds_paciente, doctor.ds_medico,
    doctor.ds_crm_nr, doctor.ds_crm_uf, client.cd_item AS client, client.ds_item AS empresa,
    proc.ds_item AS procedimento, modality.ds_item AS modalidade
FROM ${timed_visits} v
JOIN medicos doctor USING (source_db, cd_medico)
JOIN pacientes p USING (source_db, run_no, cd_paciente)
JOIN exames e USING (source_db, run_no, cd_atendimento)
JOIN cadastros room ON room.ds_tabela = 'salas'
    AND room.source_db = 'T' AND room.cd_item = v.cd_sala
JOIN cadastros client ON client.ds_tabela = 'empresas'
    AND client.source_db = 'T' AND client.cd_item = room.cd_pai
LEFT JOIN cadastros proc ON proc.ds_tabela = 'procedimentos'
    AND proc.source_db = 'T' AND proc.cd_item = e.cd_procedimento
LEFT JOIN cadastros modality ON modality.ds_tabela = 'modalidades'
    AND modality.source_db = 'T' AND modality.cd_item = proc.cd_pai
WHERE v.source_db = 'T' AND year(v.dt_data) BETWEEN 2019 AND 2022 AND doctor.sn_clinico
    AND v.nr_controle IS NOT NULL AND e.cd_procedimento IS NOT NULL
