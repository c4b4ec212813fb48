WITH pagamentos AS (SELECT * FROM main.pagamentos WHERE run_no IN (1, 2))
SELECT cd_lancamento, cd_pagamento, if(fresh.cd_pagamento IS NULL, 'gone', 'stale') AS drift,
    if(drift = 'gone', NULL, concat_ws(',',
        if(held.ds_conta IS DISTINCT FROM fresh.ds_conta, 'ds_conta', NULL),
        if(held.ds_empresa IS DISTINCT FROM fresh.ds_empresa, 'ds_empresa', NULL),
        if(held.ds_forma IS DISTINCT FROM fresh.ds_forma, 'ds_forma', NULL),
        if(held.ds_fornecedor IS DISTINCT FROM fresh.ds_fornecedor, 'ds_fornecedor', NULL),
        if(held.ds_grupo IS DISTINCT FROM fresh.ds_grupo, 'ds_grupo', NULL),
        if(held.dt_lancamento IS DISTINCT FROM fresh.dt_lancamento, 'dt_lancamento', NULL),
        if(held.dt_realizacao IS DISTINCT FROM fresh.dt_realizacao, 'dt_realizacao', NULL),
        if(held.nr_realizado IS DISTINCT FROM fresh.nr_realizado, 'nr_realizado', NULL)
    )) AS stale_columns,
    held.nr_realizado, held.dt_realizacao AS stored_settled, fresh.dt_realizacao AS current_settled
FROM ${load_payment_ledger} held
LEFT JOIN ${payment_ledger} fresh USING (cd_lancamento, cd_pagamento)
WHERE drift = 'gone' OR stale_columns <> ''
