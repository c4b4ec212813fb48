-- The visit extract of every run.
SELECT v.cd_atendimento, v.dt_data, v.dt_hora, v.nr_controle,
    strftime(v.dt_agendamento, '%Y-%m-%d %I:%m:%S') AS dt_agendamento,
    v.cd_empresa, doctor.ds_medico AS ds_executante, notice.ds_item AS ds_aviso,
    v.dt_hora_entrada AS entrada, v.dt_hora_senha AS senha, v.dt_hora_ficha AS ficha,
    v.dt_hora_sala00 AS entrada_preparo, v.dt_hora_sala10 AS saida_preparo,
    v.dt_hora_sala01 AS entrada_exame, v.dt_hora_sala02 AS saida_exame, v.dt_hora_saida AS saida,
    status.name AS ds_status, v.cd_paciente, place.ds_item AS ds_localizacao,
    v.run_no, v.clear_first
FROM ${site_visits} v
JOIN medicos doctor USING (source_db, cd_medico)
JOIN pacientes USING (source_db, run_no, cd_paciente)
LEFT JOIN ${status_names} status ON status.code = v.ds_status
LEFT JOIN cadastros notice ON notice.ds_tabela = 'atendimentos_avisos'
    AND notice.source_db = v.source_db AND notice.cd_item = v.nr_aviso
LEFT JOIN cadastros place ON place.ds_tabela = 'atendimentos_localizacao'
    AND place.source_db = v.source_db AND place.cd_item = v.cd_localizacao
