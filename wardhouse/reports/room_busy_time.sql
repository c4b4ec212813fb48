-- A stretch starts and ends at the times that no other exam of the room and day covers.
WITH exams AS (
    SELECT source_db, cd_sala, dt_hora_sala01::DATE AS exam_date, cd_atendimento,
        dt_hora_sala01 AS began, dt_hora_sala02 AS ended
    FROM atendimentos
    WHERE run_no = 2 AND cd_sala IS NOT NULL AND dt_hora_sala02 > dt_hora_sala01
),
compared AS (
    SELECT source_db, cd_sala, exam_date, a.cd_atendimento,
        epoch(a.began - exam_date) AS began_second, epoch(a.ended - exam_date) AS ended_second,
        NOT bool_or(b.began < a.began AND a.began <= b.ended) AS starts_stretch,
        NOT bool_or(b.began <= a.ended AND a.ended < b.ended) AS ends_stretch,
        count(*) FILTER (b.began < a.ended AND a.began < b.ended) > 1 AS is_overlapping
    FROM exams a JOIN exams b USING (source_db, cd_sala, exam_date)
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT source_db, cd_sala, exam_date, count(*) AS visits,
    sum(ended_second - began_second) / 60 AS total_minutes,
    (sum(DISTINCT ended_second) FILTER (ends_stretch)
        - sum(DISTINCT began_second) FILTER (starts_stretch)) / 60 AS busy_minutes,
    count(DISTINCT began_second) FILTER (starts_stretch) AS busy_spans,
    count(*) FILTER (is_overlapping) AS overlapping_visits
FROM compared
GROUP BY ALL
