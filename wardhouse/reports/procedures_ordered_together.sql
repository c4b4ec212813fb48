WITH items AS (
    SELECT DISTINCT e.source_db, e.cd_atendimento, proc.ds_item AS label
    FROM exames e
    JOIN cadastros proc ON proc.source_db = e.source_db AND proc.cd_item = e.cd_procedimento
    WHERE proc.ds_tabela = 'procedimentos' AND proc.ds_item IS NOT NULL
        AND e.run_no = 2 AND e.cd_atendimento IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY label) AS visits FROM items)
SELECT a.label AS procedure_a, b.label AS procedure_b, count(*) AS visits_together,
    a.visits AS visits_a, b.visits AS visits_b,
    count(*) * (SELECT count(DISTINCT (source_db, cd_atendimento)) FROM items)
        / (a.visits * b.visits) AS lift
FROM counted a JOIN counted b USING (source_db, cd_atendimento)
WHERE a.label < b.label
GROUP BY a.label, b.label, a.visits, b.visits
HAVING count(*) >= 2
