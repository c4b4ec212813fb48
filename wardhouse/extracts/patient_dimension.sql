SELECT * EXCLUDE (run_no, clear_first) FROM ${patient_extracts} WHERE run_no = 2
