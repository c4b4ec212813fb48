WITH exams AS (
    SELECT *, count(*) OVER (PARTITION BY cd_empresa) AS site_exams,
        (coalesce(nr_vl_particular, 0) + coalesce(nr_vl_convenio, 0))::DECIMAL(28, 2) AS amount
    FROM ${exam_facts}
),
requesters AS (
    SELECT cd_empresa, ds_crm_solicitante, min(ds_solicitante) AS ds_solicitante, count(*) AS exams,
        sum(amount)::DECIMAL(28, 2) AS billed, count(*) / min(site_exams) AS exam_share
    FROM exams
    WHERE ds_crm_solicitante IS NOT NULL
    GROUP BY 1, 2
)
SELECT cd_empresa, (row_number() OVER ranking)::INTEGER AS rank_no, * EXCLUDE (cd_empresa)
FROM requesters
WINDOW ranking AS (PARTITION BY cd_empresa ORDER BY billed DESC, exams DESC, ds_crm_solicitante)
QUALIFY rank_no <= 10
