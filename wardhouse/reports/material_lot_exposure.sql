SELECT material.ds_item AS ds_material, upper(trim(stock.ds_lote, ' ')) AS lot,
    count(DISTINCT (e.source_db, e.cd_exame)) AS exams,
    count(DISTINCT (e.source_db, v.cd_paciente)) FILTER (v.cd_paciente IS NOT NULL) AS patients,
    count(DISTINCT v.cd_empresa) AS sites, min(v.dt_data) AS first_used, max(v.dt_data) AS last_used
FROM exames e
JOIN ${site_visits} v USING (source_db, run_no, cd_atendimento)
JOIN estoques_controle stock USING (source_db, cd_exame)
JOIN cadastros material ON material.ds_tabela = 'materiais'
    AND material.source_db = e.source_db AND material.cd_item = stock.cd_material
WHERE e.run_no = 2 AND material.ds_item IS NOT NULL AND lot <> ''
GROUP BY 1, 2
