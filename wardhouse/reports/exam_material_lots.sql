SELECT v.cd_empresa, e.cd_exame, v.dt_data, stock.cd_exame IS NOT NULL AS has_stock,
    stock.cd_material, material.ds_item AS ds_material, stock.ds_lote
FROM exames e
JOIN ${site_visits} v USING (source_db, run_no, cd_atendimento)
LEFT JOIN estoques_controle stock ON stock.source_db = e.source_db AND stock.cd_exame = e.cd_exame
LEFT JOIN cadastros material ON material.ds_tabela = 'materiais'
    AND material.source_db = e.source_db AND material.cd_item = stock.cd_material
WHERE e.run_no = 2
