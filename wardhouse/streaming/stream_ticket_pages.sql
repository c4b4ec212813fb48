SELECT * FROM ${ticket_extracts} QUALIFY run_no = max(run_no) OVER (PARTITION BY idchamado)
