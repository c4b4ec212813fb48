SELECT * EXCLUDE (run_no) FROM ${production_extracts} WHERE run_no = 2
