SELECT (3 - grouping(cd_empresa) - grouping(ds_convenio) - grouping(ds_modalidade))::INTEGER
        AS detail_level,
    cd_empresa, ds_convenio, ds_modalidade, count(*) AS exams,
    sum(CASE WHEN COLUMNS('^nr_vl_') IS NULL THEN 0 ELSE COLUMNS('^nr_vl_') END)::DECIMAL(28, 2)
FROM ${exam_facts}
GROUP BY ROLLUP (cd_empresa, ds_convenio, ds_modalidade)
HAVING count(*) > 0
