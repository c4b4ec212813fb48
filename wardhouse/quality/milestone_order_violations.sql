WITH recorded AS (
    SELECT source_db, cd_atendimento, milestone, milestone_at,
        list_position([
            'dt_hora_entrada', 'dt_hora_senha', 'dt_hora_ficha', 'dt_hora_sala00',
            'dt_hora_sala10', 'dt_hora_sala01', 'dt_hora_sala02', 'dt_hora_saida'
        ], milestone) AS step
    FROM (FROM atendimentos WHERE run_no = 2)
    UNPIVOT (milestone_at FOR milestone IN (COLUMNS('^dt_hora_')))
)
SELECT source_db, cd_atendimento, milestone, lag(milestone) OVER visit AS previous_milestone,
    milestone_at, lag(milestone_at) OVER visit AS previous_at,
    epoch(lag(milestone_at) OVER visit - milestone_at) AS seconds_early
FROM recorded
WINDOW visit AS (PARTITION BY source_db, cd_atendimento ORDER BY step)
QUALIFY milestone_at < previous_at
