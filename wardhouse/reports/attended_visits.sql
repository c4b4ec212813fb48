-- The current run's dated site visits with a patient id and a control number.
SELECT cd_empresa, cd_atendimento, cd_paciente, dt_data
FROM ${site_visits}
WHERE run_no = 2 AND nr_controle IS NOT NULL AND dt_data IS NOT NULL AND cd_paciente IS NOT NULL
