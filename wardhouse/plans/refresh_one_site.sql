-- Site 1 moves on to run 2 where that has rows, and the ledger holds the keys of both runs.
WITH held AS (
    SELECT target, cd_empresa, id
    FROM ${site_keys}
    WHERE run_no = 1 OR (run_no = 2 AND cd_empresa = 1)
    QUALIFY run_no = max(run_no) OVER (PARTITION BY target, cd_empresa)
    UNION ALL
    SELECT 'lancamentos', NULL, cd_pagamento
    FROM ${ledger_extracts}
    WHERE run_no IN (1, 2)
    GROUP BY cd_lancamento, cd_pagamento
)
SELECT target, cd_empresa, count(*) AS stored_rows, min(id) AS min_id, max(id) AS max_id
FROM held
GROUP BY ALL
