SELECT * EXCLUDE (run_no, clear_first)
FROM ${visit_extracts}
WHERE run_no = (SELECT max(run_no) FROM atendimentos)
