-- Each teleradiology exam of every run, with the first signature logged after its request.
SELECT e.run_no, e.cd_exame, v.requested_at, min(log.dt_log) AS first_logged_at,
    first(log.ds_after ORDER BY log.dt_log, log.ds_after) AS first_logged_value,
    first(log.dt_log ORDER BY log.ds_after, log.dt_log) AS by_value_at
FROM exames e
JOIN ${timed_visits} v USING (source_db, run_no, cd_atendimento)
LEFT JOIN audit_log log
    ON log.cd_key = e.cd_exame AND log.dt_log > v.requested_at
    AND log.ds_field = 'dt_assinado' AND log.ds_after IS NOT NULL
WHERE e.source_db = 'T'
GROUP BY ALL
