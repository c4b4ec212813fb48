-- The vaccination extract of every run.
SELECT strftime(v.dt_data, '%Y/%m') AS data_mes, notice.ds_item AS ds_aviso,
    proc.ds_item AS ds_procedimento, modality.ds_item AS ds_modalidade, v.nr_controle, v.dt_data,
    p.ds_paciente, v.cd_paciente, p.dt_nascimento, room.ds_item AS ds_sala,
    doctor.ds_guerra AS ds_med_solicitante, booker.ds_item AS ds_fun_marcacao,
    receiver.ds_item AS ds_fun_recepcao, '1' AS nr_qtde, e.nr_vl_particular, v.dt_hora,
    company.ds_item AS ds_empresa, v.run_no
FROM atendimentos v
JOIN medicos doctor USING (source_db, cd_medico)
JOIN pacientes p USING (source_db, run_no, cd_paciente)
JOIN exames e USING (source_db, run_no, cd_atendimento)
JOIN cadastros room ON room.ds_tabela = 'salas'
    AND room.source_db = 'I' AND room.cd_item = v.cd_sala
JOIN cadastros company ON company.ds_tabela = 'empresas'
    AND company.source_db = 'I' AND company.cd_item = room.cd_pai
JOIN cadastros plan ON plan.ds_tabela = 'planos'
    AND plan.source_db = 'I' AND plan.cd_item = e.cd_plano
JOIN cadastros proc ON proc.ds_tabela = 'procedimentos'
    AND proc.source_db = 'I' AND proc.cd_item = e.cd_procedimento
JOIN cadastros modality ON modality.ds_tabela = 'modalidades'
    AND modality.source_db = 'I' AND modality.cd_item = proc.cd_pai
LEFT JOIN cadastros notice ON notice.ds_tabela = 'atendimentos_avisos'
    AND notice.source_db = 'I' AND notice.cd_item = v.nr_aviso
LEFT JOIN cadastros booker ON booker.ds_tabela = 'funcionarios'
    AND booker.source_db = 'I' AND booker.cd_item = v.cd_funcionario_marcacao
LEFT JOIN cadastros receiver ON receiver.ds_tabela = 'funcionarios'
    AND receiver.source_db = 'I' AND receiver.cd_item = v.cd_funcionario_recepcao
WHERE v.source_db = 'I' AND company.cd_item = 21 AND v.nr_controle IS NOT NULL
