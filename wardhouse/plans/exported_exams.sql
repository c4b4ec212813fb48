-- The pseudonymized export, with each patient's source and id where it has a token.
WITH exams AS (
    SELECT v.source_db || ':' || p.cd_paciente AS patient, e.cd_empresa,
        year(v.dt_data)::INTEGER AS visit_year,
        CASE WHEN trim(p.ds_sexo, ' ') IN ('F', 'f', 'M', 'm') THEN upper(trim(p.ds_sexo)) END AS sex,
        (year(p.dt_nascimento) // 10 * 10)::INTEGER AS birth_decade, ds_modalidade, ds_procedimento
    FROM ${exam_facts} e
    JOIN ${site_visits} v USING (cd_empresa, cd_atendimento)
    LEFT JOIN pacientes p USING (source_db, run_no, cd_paciente)
    WHERE v.run_no = 2
)
SELECT CASE WHEN NOT suppressed THEN COLUMNS('patient|cd_empresa|visit_year|sex|birth_decade') END,
    ds_modalidade, ds_procedimento, suppressed
FROM (
    SELECT *, count(DISTINCT patient) OVER traits < 5 AS suppressed
    FROM exams
    WINDOW traits AS (PARTITION BY cd_empresa, visit_year, sex, birth_decade)
)
