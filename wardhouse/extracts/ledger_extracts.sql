-- The ledger extract of every run.
SELECT p.cd_pagamento, p.cd_lancamento, p.dt_lancamento, p.dt_realizacao,
    if(heading.sn_despesa, -p.nr_realizado, p.nr_realizado) AS nr_realizado,
    heading.ds_item AS ds_grupo, supplier.ds_item AS ds_fornecedor, means.ds_item AS ds_forma,
    company.ds_item AS ds_empresa, account.ds_item AS ds_conta, p.run_no
FROM pagamentos p
JOIN lancamentos entry USING (run_no, cd_lancamento)
JOIN cadastros supplier ON supplier.ds_tabela = 'fornecedores'
    AND supplier.source_db = 'A' AND supplier.cd_item = entry.cd_fornecedor
JOIN cadastros company ON company.ds_tabela = 'empresas'
    AND company.source_db = 'A' AND company.cd_item = entry.cd_empresa
JOIN cadastros account ON account.ds_tabela = 'contas'
    AND account.source_db = 'A' AND account.cd_item = entry.cd_conta
JOIN cadastros heading ON heading.ds_tabela = 'contas_grupos'
    AND heading.source_db = 'A' AND heading.cd_item = account.cd_pai
LEFT JOIN cadastros means ON means.ds_tabela = 'lancamentos_formas'
    AND means.source_db = 'A' AND means.cd_item = p.cd_forma
