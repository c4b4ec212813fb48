WITH visits AS (
    SELECT *, date_trunc('month', min(dt_data) OVER (PARTITION BY cd_empresa, cd_paciente))::DATE
        AS cohort_month
    FROM ${attended_visits}
),
counts AS (
    SELECT cd_empresa, cohort_month,
        date_diff('month', cohort_month, dt_data)::INTEGER AS months_later,
        count(DISTINCT cd_paciente) AS active_patients
    FROM visits
    GROUP BY ALL
)
SELECT c.*, cohort.active_patients AS cohort_size,
    c.active_patients / cohort.active_patients AS retention
FROM counts c JOIN counts cohort USING (cd_empresa, cohort_month)
WHERE cohort.months_later = 0
