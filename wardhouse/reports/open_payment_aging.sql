SELECT ds_fornecedor,
    CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
        ELSE '91+' END AS age_band,
    count(*) AS payments, sum(greatest(nr_realizado, 0))::DECIMAL(28, 2) AS receivable,
    sum(least(nr_realizado, 0))::DECIMAL(28, 2) AS payable, min(dt_lancamento) AS oldest_posted
FROM (SELECT *, DATE '2022-12-31' - dt_lancamento AS age FROM ${payment_ledger})
WHERE age >= 0 AND (dt_realizacao IS NULL OR dt_realizacao > DATE '2022-12-31')
GROUP BY ALL
