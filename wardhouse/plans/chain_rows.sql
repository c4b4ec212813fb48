-- The stored rows, as text, of the four tables that a site's chain loads.
SELECT 'atendimentos' AS target, cd_empresa, NULL AS lot, to_json(held)::VARCHAR AS contents
FROM ${load_site_visits} held
UNION ALL SELECT 'exames', cd_empresa, ds_lote, to_json(held)::VARCHAR FROM ${load_site_exams} held
UNION ALL SELECT 'pacientes', cd_empresa, NULL, to_json(held)::VARCHAR
FROM ${load_site_patients} held
UNION ALL SELECT 'lancamentos', NULL, NULL, to_json(held)::VARCHAR FROM ${load_payment_ledger} held
