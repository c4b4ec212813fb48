SELECT idchamado, categoria,
    first(value ORDER BY id) FILTER (label = 'Unidade') AS unidade,
    first(value ORDER BY id) FILTER (label = 'Setor') AS setor,
    first(value ORDER BY id) FILTER (label = 'Equipamento') AS equipamento,
    first(value ORDER BY id) FILTER (label = 'Ramal') AS ramal,
    count(id) - count(*) FILTER (label IN ('Unidade', 'Setor', 'Equipamento', 'Ramal'))
        AS other_fields
FROM ${helpdesk_tickets} LEFT JOIN ${ticket_custom_fields} USING (idchamado)
GROUP BY 1, 2
