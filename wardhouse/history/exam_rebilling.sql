WITH priced AS (
    SELECT *,
        (coalesce(nr_vl_particular, 0) + coalesce(nr_vl_convenio, 0))::DECIMAL(28, 2) AS billed
    FROM exames
)
SELECT source_db, cd_exame,
    concat_ws(',',
        if(a.cd_plano IS DISTINCT FROM b.cd_plano, 'cd_plano', NULL),
        if(a.nr_vl_co IS DISTINCT FROM b.nr_vl_co, 'nr_vl_co', NULL),
        if(a.nr_vl_convenio IS DISTINCT FROM b.nr_vl_convenio, 'nr_vl_convenio', NULL),
        if(a.nr_vl_ct IS DISTINCT FROM b.nr_vl_ct, 'nr_vl_ct', NULL),
        if(a.nr_vl_hm IS DISTINCT FROM b.nr_vl_hm, 'nr_vl_hm', NULL),
        if(a.nr_vl_md IS DISTINCT FROM b.nr_vl_md, 'nr_vl_md', NULL),
        if(a.nr_vl_mf IS DISTINCT FROM b.nr_vl_mf, 'nr_vl_mf', NULL),
        if(a.nr_vl_particular IS DISTINCT FROM b.nr_vl_particular, 'nr_vl_particular', NULL)
    ) AS changed_columns,
    a.billed AS old_billed, b.billed AS new_billed,
    (b.billed - a.billed)::DECIMAL(28, 2) AS difference
FROM priced a JOIN priced b USING (source_db, cd_exame)
WHERE a.run_no = 1 AND b.run_no = 2 AND changed_columns <> ''
