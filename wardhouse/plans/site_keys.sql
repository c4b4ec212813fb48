-- The keys that every run extracts for the three site tables.
SELECT 'atendimentos' AS target, run_no, cd_empresa, cd_atendimento AS id FROM ${visit_extracts}
UNION ALL
SELECT 'exames', run_no, cd_empresa, cd_exame FROM ${exam_extracts}
UNION ALL
SELECT 'pacientes', run_no, cd_empresa, cd_paciente FROM ${patient_extracts}
