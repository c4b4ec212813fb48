-- An exam takes its last row, with the site from its first.
SELECT * EXCLUDE (run_no)
    REPLACE (first(cd_empresa) OVER (PARTITION BY cd_exame ORDER BY run_no) AS cd_empresa)
FROM ${production_extracts}
QUALIFY run_no = max(run_no) OVER (PARTITION BY cd_exame)
