SELECT * EXCLUDE (run_no) FROM ${vaccination_extracts} WHERE run_no = 2
