SELECT * EXCLUDE (run_no)
FROM ${custom_field_extracts}
WHERE run_no = (SELECT max(run_no) FROM ${ticket_extracts})
