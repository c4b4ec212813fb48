SELECT * EXCLUDE (run_no) FROM ${custom_field_extracts} WHERE run_no = 2
