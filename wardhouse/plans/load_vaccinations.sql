SELECT * EXCLUDE (run_no) FROM ${vaccination_extracts} QUALIFY run_no = max(run_no) OVER ()
