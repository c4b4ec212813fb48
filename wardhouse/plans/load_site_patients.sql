-- A cleared site holds its last non-empty extract. Elsewhere a patient keeps their first row,
-- with the name from their last.
SELECT * EXCLUDE (run_no, clear_first) REPLACE (first(ds_paciente) OVER newest_first AS ds_paciente)
FROM ${patient_extracts}
WINDOW site AS (PARTITION BY cd_empresa), patient AS (PARTITION BY cd_empresa, cd_paciente),
    newest_first AS (PARTITION BY cd_empresa, cd_paciente ORDER BY run_no DESC)
QUALIFY run_no = if(clear_first, max(run_no) OVER site, min(run_no) OVER patient)
