WITH extracted AS (
    SELECT 'atendimentos' AS target, cd_empresa, 1 AS children FROM ${visit_facts}
    UNION ALL
    SELECT 'exames', cd_empresa, (
        SELECT count(*) FROM estoques_controle stock
        WHERE stock.source_db = site.source_db AND stock.cd_exame = exam.cd_exame
    )
    FROM ${exam_facts} exam JOIN site_registry site ON site.warehouse_id = exam.cd_empresa
    UNION ALL SELECT 'pacientes', cd_empresa, 1 FROM ${patient_dimension}
    UNION ALL SELECT 'vacinacoes', NULL, 1 FROM ${vaccination_facts}
    UNION ALL SELECT 'lancamentos', NULL, 1 FROM ${payment_ledger}
    UNION ALL
    SELECT 'teleradiologia', NULL, (SELECT count(*) FROM laudos_assinados WHERE cd_laudo = cd_exame)
    FROM ${teleradiology_production}
)
SELECT target, cd_empresa, sum(greatest(children, 1))::BIGINT AS source_rows,
    count(*) AS extract_rows
FROM extracted
GROUP BY ALL
