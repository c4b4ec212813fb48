SELECT 'atendimentos' AS target, count(*) AS stored_rows FROM ${load_site_visits}
UNION ALL SELECT 'exames', count(*) FROM ${load_site_exams}
UNION ALL SELECT 'pacientes', count(*) FROM ${load_site_patients}
UNION ALL SELECT 'lancamentos', count(*) FROM ${load_payment_ledger}
UNION ALL SELECT 'vacinacoes', count(*) FROM ${load_vaccinations}
UNION ALL SELECT 'teleradiologia', count(*) FROM ${load_teleradiology_production}
UNION ALL SELECT 'chamados', count(*) FROM ${load_helpdesk_tickets}
UNION ALL SELECT 'chamados_campos', count(*) FROM ${load_ticket_custom_fields}
