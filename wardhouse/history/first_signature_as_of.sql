SELECT * EXCLUDE (run_no), coalesce(by_value_at > first_logged_at, false) AS differs
FROM ${first_signatures}
WHERE run_no = 2
