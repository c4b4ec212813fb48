WITH uses AS (
    SELECT 'atendimentos' AS owner, source_db, name, id
    FROM (FROM atendimentos WHERE run_no = 2)
    UNPIVOT INCLUDE NULLS (id FOR name IN (cd_sala, cd_medico, cd_revisor, cd_paciente))
    UNION ALL
    SELECT 'exames', source_db, name, id
    FROM (FROM exames WHERE run_no = 2)
    UNPIVOT INCLUDE NULLS (id FOR name IN (cd_atendimento, cd_procedimento, cd_plano, cd_medico))
    UNION ALL
    SELECT 'estoques_controle', source_db, name, id
    FROM estoques_controle UNPIVOT INCLUDE NULLS (id FOR name IN (cd_exame, cd_material))
    UNION ALL
    SELECT 'pagamentos', 'A', 'cd_lancamento', cd_lancamento FROM pagamentos WHERE run_no = 2
    UNION ALL
    SELECT 'lancamentos', 'A', name, id
    FROM (FROM lancamentos WHERE run_no = 2)
    UNPIVOT INCLUDE NULLS (id FOR name IN (cd_conta, cd_fornecedor))
),
targets AS (
    SELECT source_db, unnest(['cd_medico', 'cd_revisor']) AS name, cd_medico AS id FROM medicos
    UNION ALL SELECT source_db, 'cd_paciente', cd_paciente FROM pacientes WHERE run_no = 2
    UNION ALL SELECT source_db, 'cd_atendimento', cd_atendimento FROM atendimentos WHERE run_no = 2
    UNION ALL SELECT source_db, 'cd_exame', cd_exame FROM exames WHERE run_no = 2
    UNION ALL SELECT 'A', 'cd_lancamento', cd_lancamento FROM lancamentos WHERE run_no = 2
    UNION ALL
    SELECT source_db, MAP {
        'salas': 'cd_sala', 'procedimentos': 'cd_procedimento', 'planos': 'cd_plano',
        'materiais': 'cd_material', 'contas': 'cd_conta', 'fornecedores': 'cd_fornecedor'
    }[ds_tabela], cd_item
    FROM cadastros
)
SELECT owner || '.' || name AS ref_name, source_db, count(*) AS total_rows,
    count(*) - count(uses.id) AS null_rows,
    count(uses.id) FILTER (targets.id IS NULL) AS orphan_rows,
    count(DISTINCT uses.id) FILTER (targets.id IS NULL) AS orphan_ids
FROM uses LEFT JOIN targets USING (source_db, name, id)
GROUP BY 1, 2
