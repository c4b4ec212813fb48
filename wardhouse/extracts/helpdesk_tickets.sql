SELECT * EXCLUDE (run_no, fetch_id) FROM ${ticket_extracts} WHERE run_no = 2
