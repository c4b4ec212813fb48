-- Every patient is looked at in every run; `tracked` is null in a run that lacks them.
WITH states AS (
    SELECT source_db, cd_paciente, run_no,
        if(p.run_no IS NULL, NULL,
            struct_pack(ds_paciente, dt_nascimento, ds_cpf, ds_civil, ds_cidade)) AS tracked
    FROM (SELECT DISTINCT source_db, cd_paciente FROM pacientes)
    CROSS JOIN (SELECT DISTINCT run_no FROM pacientes)
    LEFT JOIN pacientes p USING (source_db, cd_paciente, run_no)
),
changes AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY source_db, cd_paciente ORDER BY run_no)
)
SELECT source_db, cd_paciente, run_no AS from_run,
    lead(run_no) OVER (PARTITION BY source_db, cd_paciente ORDER BY run_no) AS to_run, tracked.*
FROM changes
QUALIFY tracked IS NOT NULL
