-- The names of the visit status codes.
SELECT generate_subscripts(names, 1) AS code, unnest(names) AS name
FROM (
    SELECT [
        'CANCELADO', 'MARCADO', 'CONFIRMADO', 'BLOQUEADO', 'ATENDIDO', 'ENTREGA RESULTADO',
        'MODIFICACAO DADOS', 'TRANSFERENCIA HORARIO', 'IMPRESSAO FICHA', 'DIGITACAO LAUDO',
        'RECEPCAO', 'IMPRESSAO LAUDO', 'IMPRESSAO ETIQUETA', 'CONGELADO', 'ASSINATURA LAUDO',
        'ASSINATURA PROVISORIA', 'IMPRESSAO PROTOCOLO'
    ] AS names
)
