WITH counts AS (
    SELECT cd_empresa, date_trunc('month', dt_data)::DATE AS month_start, name, count(*) AS visits
    FROM ${site_visits} LEFT JOIN ${status_names} ON code = ds_status
    WHERE run_no = 2 AND dt_data IS NOT NULL
    GROUP BY ALL
)
SELECT c.cd_empresa, c.month_start, c.name AS ds_status, c.visits,
    c.visits / sum(c.visits) OVER (PARTITION BY c.cd_empresa, c.month_start) AS share,
    c.visits - coalesce(earlier.visits, 0) AS monthly_change
FROM counts c
LEFT JOIN counts earlier
    ON earlier.cd_empresa = c.cd_empresa AND earlier.name IS NOT DISTINCT FROM c.name
    AND earlier.month_start = c.month_start - INTERVAL 1 MONTH
