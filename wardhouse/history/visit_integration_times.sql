SELECT cd_exame, cd_atendimento, by_visit.first_at AS by_visit_id, by_exam.first_at AS by_exam_id,
    coalesce(by_visit.times, 0) AS visit_inserts, by_visit_id IS DISTINCT FROM by_exam_id AS differs
FROM exames
LEFT JOIN ${integrations} by_visit ON by_visit.cd_key = cd_atendimento
LEFT JOIN ${integrations} by_exam ON by_exam.cd_key = cd_exame
WHERE source_db = 'T' AND run_no = 2
