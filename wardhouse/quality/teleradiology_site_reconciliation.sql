WITH exams AS (
    SELECT cd_empresa, v.dt_data, false AS remote
    FROM ${exam_facts} JOIN ${site_visits} v USING (cd_empresa, cd_atendimento)
    WHERE v.run_no = 2
    UNION ALL
    SELECT cd_empresa, data, true FROM ${teleradiology_production}
)
SELECT cd_empresa, date_trunc('month', dt_data)::DATE AS month_start,
    count(*) FILTER (NOT remote) AS site_exams, count(*) FILTER (remote) AS tele_exams,
    site_exams - tele_exams AS difference, tele_exams / nullif(site_exams, 0) AS tele_share
FROM exams
WHERE year(dt_data) BETWEEN 2019 AND 2022
GROUP BY 1, 2
