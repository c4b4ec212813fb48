SELECT * EXCLUDE (run_no, clear_first) FROM ${visit_extracts} WHERE run_no = 2
