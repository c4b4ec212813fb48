-- Each item of a usable page, with the ticket keys that it lacks.
SELECT *, item ->> '$.idchamado' AS idchamado,
    list_filter([
        'idchamado', 'protocolo', 'titulo', 'email_cliente', 'prioridade', 'tempotrabalho',
        'tempoabertura', 'data_criacao', 'deadline', 'nomecliente', 'tipochamado',
        'avaliadoproblemaresolvido', 'avaliadoatendimento', 'avaliacaocomentario',
        'dataprimeiraresposta', 'dataencerramento', 'ultimasituacao', 'dataultimasituacao',
        'sla_inicio', 'sla_deadline', 'sla_inicializacao_cumprido', 'sla_deadline_cumprido',
        'descsituacao', 'categoria', 'departamento', 'atendente', 'id_cliente', 'status',
        'dataultimostatus', 'nomeorganizacao'
    ], lambda name: NOT list_contains(coalesce(json_keys(item), []), name)) AS absent
FROM (
    SELECT fetch_id, run_no, page_no,
        generate_subscripts(items, 1) - 1 AS item_pos, unnest(items) AS item
    FROM ${parsed_pages}
)
