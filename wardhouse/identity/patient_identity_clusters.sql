WITH RECURSIVE keyed AS (SELECT *, struct_pack(source_db, cd_paciente) AS id FROM ${patient_keys}),
links AS (
    SELECT a.id AS here, b.id AS there FROM keyed a JOIN keyed b USING (tax)
    UNION
    SELECT a.id, b.id FROM keyed a JOIN keyed b USING (name, dt_nascimento)
),
reachable AS (
    SELECT id, id AS other FROM keyed
    UNION
    SELECT id, there FROM reachable JOIN links ON here = other
)
SELECT id.source_db AS source_db, id.cd_paciente AS cd_paciente,
    min(other).source_db AS person_source, min(other).cd_paciente AS person_id,
    count(*) AS records, count(DISTINCT other.source_db) AS sources
FROM reachable
GROUP BY 1, 2
