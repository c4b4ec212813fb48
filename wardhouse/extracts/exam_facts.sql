SELECT * EXCLUDE (run_no, clear_first) FROM ${exam_extracts} WHERE run_no = 2
