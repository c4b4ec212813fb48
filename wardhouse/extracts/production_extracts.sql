-- The teleradiology extract of every run.
SELECT x.empresa, x.dt_data AS data, x.ds_paciente AS paciente, x.nr_controle AS protocolo,
    notice.ds_item AS aviso, x.modalidade, x.procedimento, x.ds_medico AS medico_executante,
    second_reader.ds_medico AS medico_revisor, x.cd_exame,
    second_reader.ds_crm_nr AS crm_medico_revisor, second_reader.ds_crm_uf AS crm_uf_med_revisor,
    x.ds_crm_nr AS crm_medico_executante, x.ds_crm_uf AS crm_uf_med_executante,
    x.requested_at AS dthora_pedido_cliente, integration.first_at AS dthora_integracao_tele,
    coalesce(signature.by_value_at, x.dt_assinado) AS dt_primeira_assinatura,
    x.dt_assinado AS dt_hora_assinado,
    if(complement.ds_item IS NULL, NULL, coalesce(string_split(complement.ds_item, '- ')[2], ''))
        AS ds_complemento,
    finding.ds_item AS ds_achado,
    MAP {
        4: 1, 11: 18, 26: 10, 69: 5, 67: 6, 56: 4, 66: 9, 62: 20, 51: 2, 40: 11, 9: 19, 60: 8, 53: 3
    }[x.client]::BIGINT AS cd_empresa,
    x.cd_auditor,
    MAP {
        1: 'Laudo em Concordancia', 2: 'Correcao do Formato do Laudo',
        3: 'Erro Conceitual Parcial', 4: 'Erro Conceitual Completo'
    }[x.nr_score] AS ds_auditoria,
    x.run_no
FROM ${reported_exams} x
JOIN ${first_signatures} signature USING (run_no, cd_exame)
LEFT JOIN ${integrations} integration ON integration.cd_key = x.cd_exame
LEFT JOIN medicos second_reader
    ON second_reader.source_db = 'T' AND second_reader.cd_medico = x.cd_revisor
LEFT JOIN cadastros notice ON notice.ds_tabela = 'atendimentos_avisos'
    AND notice.source_db = 'T' AND notice.cd_item = x.nr_aviso
LEFT JOIN cadastros complement ON complement.ds_tabela = 'atendimentos_complementos'
    AND complement.source_db = 'T' AND complement.cd_item = x.cd_complemento
LEFT JOIN cadastros finding ON finding.ds_tabela = 'laudos_achados_tipos'
    AND finding.source_db = 'T' AND finding.cd_item = x.cd_achado
