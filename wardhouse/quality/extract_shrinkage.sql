WITH months AS (
    SELECT cd_empresa, date_trunc('month', dt_data)::DATE AS month_start,
        count(*) FILTER (run_no = 1) AS previous_visits,
        count(*) FILTER (run_no = 2) AS current_visits,
        greatest(previous_visits - current_visits, 0) AS lost
    FROM ${visit_extracts}
    GROUP BY 1, 2
)
SELECT *, sum(lost) OVER site / sum(previous_visits) OVER site AS site_lost_share
FROM months
WINDOW site AS (PARTITION BY cd_empresa)
QUALIFY lost > 0
