-- A cleared site holds its last non-empty extract. Elsewhere an exam keeps its first row.
SELECT * EXCLUDE (run_no, clear_first)
FROM ${exam_extracts}
WINDOW site AS (PARTITION BY cd_empresa), exam AS (PARTITION BY cd_empresa, cd_exame)
QUALIFY run_no = if(clear_first, max(run_no) OVER site, min(run_no) OVER exam)
