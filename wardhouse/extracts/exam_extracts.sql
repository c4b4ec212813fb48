-- The exam extract of every run.
WITH first_lot AS (
    SELECT * FROM estoques_controle
    QUALIFY row_number() OVER (
        PARTITION BY source_db, cd_exame ORDER BY cd_material NULLS LAST, ds_lote NULLS LAST) = 1
)
SELECT e.cd_atendimento, e.cd_exame, insurer.ds_item AS ds_convenio,
    modality.ds_item AS ds_modalidade, proc.ds_item AS ds_procedimento,
    doctor.ds_medico AS ds_solicitante,
    doctor.ds_crm_nr || '-' || doctor.ds_crm_uf AS ds_crm_solicitante,
    COLUMNS('^nr_vl_'), v.cd_empresa, material.ds_item AS ds_material, lot.ds_lote,
    e.run_no, v.clear_first
FROM exames e
JOIN ${site_visits} v USING (source_db, run_no, cd_atendimento)
JOIN cadastros proc ON proc.ds_tabela = 'procedimentos'
    AND proc.source_db = e.source_db AND proc.cd_item = e.cd_procedimento
JOIN cadastros modality ON modality.ds_tabela = 'modalidades'
    AND modality.source_db = e.source_db AND modality.cd_item = proc.cd_pai
JOIN cadastros plan ON plan.ds_tabela = 'planos'
    AND plan.source_db = e.source_db AND plan.cd_item = e.cd_plano
JOIN cadastros insurer ON insurer.ds_tabela = 'fornecedores'
    AND insurer.source_db = e.source_db AND insurer.cd_item = plan.cd_pai
LEFT JOIN medicos doctor ON doctor.source_db = e.source_db AND doctor.cd_medico = e.cd_medico
LEFT JOIN first_lot lot ON lot.source_db = e.source_db AND lot.cd_exame = e.cd_exame
LEFT JOIN cadastros material ON material.ds_tabela = 'materiais'
    AND material.source_db = e.source_db AND material.cd_item = lot.cd_material
