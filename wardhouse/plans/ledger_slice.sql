SELECT * FROM ${payment_ledger} ORDER BY cd_lancamento, cd_pagamento LIMIT 500 OFFSET 100
