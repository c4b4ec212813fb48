WITH paid AS (
    SELECT * FROM pagamentos JOIN lancamentos USING (run_no, cd_lancamento)
    WHERE run_no = 2 AND nr_realizado <> 0
)
SELECT p.cd_pagamento, p.cd_lancamento, p.cd_fornecedor, p.dt_lancamento, p.nr_realizado,
    count(*) AS twins, min(twin.cd_pagamento) AS first_twin
FROM paid p JOIN paid twin USING (cd_empresa, cd_fornecedor, nr_realizado)
WHERE twin.cd_pagamento < p.cd_pagamento AND twin.cd_lancamento <> p.cd_lancamento
    AND abs(twin.dt_lancamento - p.dt_lancamento) <= 3
GROUP BY ALL
