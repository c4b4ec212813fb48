WITH months AS (
    SELECT ds_empresa, ds_grupo, date_trunc('month', dt_realizacao)::DATE AS month_start,
        count(*) AS payments, sum(greatest(nr_realizado, 0))::DECIMAL(28, 2) AS inflow,
        sum(least(nr_realizado, 0))::DECIMAL(28, 2) AS outflow
    FROM ${payment_ledger}
    WHERE dt_realizacao IS NOT NULL
    GROUP BY ALL
)
SELECT *, (inflow + outflow)::DECIMAL(28, 2) AS net,
    (sum(inflow + outflow) OVER to_date)::DECIMAL(28, 2) AS running_balance
FROM months
WINDOW to_date AS (PARTITION BY ds_empresa, ds_grupo ORDER BY month_start)
