-- The ticket extract of every run.
SELECT idchamado,
    item ->> 'protocolo' AS protocolo,
    item ->> 'titulo' AS titulo,
    item ->> 'email_cliente' AS email_cliente,
    item ->> 'prioridade' AS prioridade,
    item ->> 'tempotrabalho' AS tempotrabalho,
    item ->> 'tempoabertura' AS tempoabertura,
    item ->> 'data_criacao' AS data_criacao,
    item ->> 'deadline' AS deadline,
    item ->> 'nomecliente' AS nomecliente,
    item ->> 'tipochamado' AS tipochamado,
    item ->> 'avaliadoproblemaresolvido' AS avaliadoproblemaresolvido,
    item ->> 'avaliadoatendimento' AS avaliadoatendimento,
    item ->> 'avaliacaocomentario' AS avaliacaocomentario,
    item ->> 'dataprimeiraresposta' AS dataprimeiraresposta,
    item ->> 'dataencerramento' AS dataencerramento,
    item ->> 'ultimasituacao' AS ultimasituacao,
    item ->> 'dataultimasituacao' AS dataultimasituacao,
    item ->> 'sla_inicio' AS sla_inicio,
    item ->> 'sla_deadline' AS sla_deadline,
    item ->> 'sla_inicializacao_cumprido' AS sla_inicializacao_cumprido,
    item ->> 'sla_deadline_cumprido' AS sla_deadline_cumprido,
    item ->> 'descsituacao' AS descsituacao,
    item ->> 'categoria' AS categoria,
    item ->> 'departamento' AS departamento,
    item ->> 'atendente' AS atendente,
    item ->> 'id_cliente' AS id_cliente,
    item ->> 'status' AS status,
    item ->> 'dataultimostatus' AS dataultimostatus,
    item ->> 'nomeorganizacao' AS nomeorganizacao,
    run_no, fetch_id
FROM ${page_items}
WHERE absent = [] AND idchamado IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_no, idchamado ORDER BY fetch_id, item_pos) = 1
