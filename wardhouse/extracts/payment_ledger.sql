SELECT * EXCLUDE (run_no) FROM ${ledger_extracts} WHERE run_no = 2
