-- The source visits of every run that took place at a registered site.
SELECT visit.*, site.warehouse_id AS cd_empresa, site.clear_first
FROM atendimentos visit
JOIN cadastros room ON room.ds_tabela = 'salas'
    AND room.source_db = visit.source_db AND room.cd_item = visit.cd_sala
JOIN cadastros company ON company.ds_tabela = 'empresas'
    AND company.source_db = visit.source_db AND company.cd_item = room.cd_pai
JOIN site_registry site ON site.source_db = company.source_db AND site.source_id = company.cd_item
