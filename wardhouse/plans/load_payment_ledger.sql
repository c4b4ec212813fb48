SELECT * EXCLUDE (first_run, last_run) FROM ${stream_ledger_upserts}
