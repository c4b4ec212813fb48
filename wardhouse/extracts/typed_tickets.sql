WITH cells AS (
    SELECT idchamado, name, text,
        CASE
            WHEN name IN ('data_criacao', 'deadline', 'dataprimeiraresposta', 'dataencerramento')
                THEN strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
                    AND length(text) = 19 AND text >= '0001'
            WHEN name = 'avaliadoproblemaresolvido' OR name LIKE '%cumprido'
                THEN text IN ('true', 'false')
            ELSE regexp_full_match(text, '-?[0-9]{1,18}')
        END AS fits
    FROM ${helpdesk_tickets}
    UNPIVOT INCLUDE NULLS (text FOR name IN (
        protocolo, prioridade, tempotrabalho, tempoabertura, avaliadoatendimento,
        data_criacao, deadline, dataprimeiraresposta, dataencerramento,
        avaliadoproblemaresolvido, sla_inicializacao_cumprido, sla_deadline_cumprido
    ))
),
tickets AS (
    SELECT idchamado, map(list(name), list(if(fits, text, NULL))) AS good,
        string_agg(name, ',' ORDER BY name) FILTER (text <> '' AND fits IS NOT TRUE) AS bad_columns
    FROM cells
    GROUP BY idchamado
)
SELECT idchamado,
    good['protocolo']::BIGINT AS protocolo,
    good['prioridade']::BIGINT AS prioridade,
    good['tempotrabalho']::BIGINT AS tempotrabalho,
    good['tempoabertura']::BIGINT AS tempoabertura,
    good['avaliadoatendimento']::BIGINT AS avaliadoatendimento,
    good['data_criacao']::TIMESTAMP AS data_criacao,
    good['deadline']::TIMESTAMP AS deadline,
    good['dataprimeiraresposta']::TIMESTAMP AS dataprimeiraresposta,
    good['dataencerramento']::TIMESTAMP AS dataencerramento,
    good['avaliadoproblemaresolvido']::BOOLEAN AS avaliadoproblemaresolvido,
    good['sla_inicializacao_cumprido']::BOOLEAN AS sla_inicializacao_cumprido,
    good['sla_deadline_cumprido']::BOOLEAN AS sla_deadline_cumprido,
    bad_columns
FROM tickets
