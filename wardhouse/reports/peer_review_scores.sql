WITH doctors AS (
    SELECT cd_medico, ds_medico, year(dt_data)::INTEGER AS exam_year, count(*) AS exams,
        count(*) FILTER (nr_score BETWEEN 1 AND 4) AS audited,
        count(*) FILTER (nr_score = 1) AS agreed, count(*) FILTER (nr_score = 2) AS format_fixes,
        count(*) FILTER (nr_score = 3) AS partial_errors,
        count(*) FILTER (nr_score = 4) AS complete_errors
    FROM ${reported_exams}
    WHERE run_no = 2
    GROUP BY ALL
)
SELECT *, audited / exams AS coverage,
    (partial_errors + complete_errors) / nullif(audited, 0) AS error_rate,
    (
        SELECT sum(peer.partial_errors + peer.complete_errors) / nullif(sum(peer.audited), 0)
        FROM doctors peer
        WHERE peer.exam_year = d.exam_year AND peer.cd_medico <> d.cd_medico
    ) AS peer_error_rate
FROM doctors d
