-- A payment keeps its first row, with the account and amount from its last.
SELECT * EXCLUDE (run_no) REPLACE (
        first(ds_conta) OVER newest_first AS ds_conta,
        first(nr_realizado) OVER newest_first AS nr_realizado
    ),
    run_no AS first_run, first(run_no) OVER newest_first AS last_run
FROM ${ledger_extracts}
WINDOW newest_first AS (PARTITION BY cd_lancamento, cd_pagamento ORDER BY run_no DESC)
QUALIFY run_no = min(run_no) OVER (PARTITION BY cd_lancamento, cd_pagamento)
