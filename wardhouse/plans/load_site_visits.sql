-- A cleared site holds its last non-empty extract. Elsewhere a visit keeps its first row, with
-- the patient from its last.
SELECT * EXCLUDE (run_no, clear_first) REPLACE (first(cd_paciente) OVER newest_first AS cd_paciente)
FROM ${visit_extracts}
WINDOW site AS (PARTITION BY cd_empresa), visit AS (PARTITION BY cd_empresa, cd_atendimento),
    newest_first AS (PARTITION BY cd_empresa, cd_atendimento ORDER BY run_no DESC)
QUALIFY run_no = if(clear_first, max(run_no) OVER site, min(run_no) OVER visit)
