SELECT row_number() OVER in_order AS row_no, (row_number() OVER in_order + 499) // 500 AS page_no, *
FROM ${payment_ledger}
WINDOW in_order AS (ORDER BY cd_lancamento, cd_pagamento)
