SELECT * EXCLUDE (run_no, fetch_id) FROM ${ticket_extracts} QUALIFY run_no = max(run_no) OVER ()
