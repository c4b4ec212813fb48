SELECT cd_empresa, cd_atendimento,
    strftime(v.dt_agendamento, '%Y-%m-%d %I:%m:%S') AS legacy_text,
    strftime(v.dt_agendamento, '%Y-%m-%d %H:%M:%S') AS corrected_text,
    requested_at AS scheduled_at, epoch(requested_at - v.dt_agendamento) / 3600 AS lead_hours
FROM ${site_visits} JOIN ${timed_visits} v USING (source_db, run_no, cd_atendimento)
WHERE run_no = 2
