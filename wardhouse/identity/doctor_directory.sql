WITH work AS (
    SELECT *,
        (SELECT count(*) FROM atendimentos v
            WHERE run_no = 2 AND v.source_db = d.source_db AND v.cd_medico = d.cd_medico) AS did,
        (SELECT count(*) FROM atendimentos v
            WHERE run_no = 2 AND v.source_db = d.source_db AND v.cd_revisor = d.cd_medico)
            AS checked,
        (SELECT count(*) FROM exames e
            WHERE run_no = 2 AND e.source_db = d.source_db AND e.cd_medico = d.cd_medico) AS asked
    FROM ${licensed_doctors} d
)
SELECT licence, min(ds_medico) AS doctor_name, count(*) AS records,
    count(DISTINCT source_db) AS sources, sum(did)::BIGINT AS performed,
    sum(checked)::BIGINT AS reviewed, sum(asked)::BIGINT AS requested
FROM work
GROUP BY licence
