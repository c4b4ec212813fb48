SELECT * EXCLUDE (run_no, clear_first), run_no AS first_run
FROM ${exam_extracts}
QUALIFY run_no = min(run_no) OVER (PARTITION BY cd_empresa, cd_exame)
