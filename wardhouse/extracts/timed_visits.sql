-- The source visits of every run with their request time.
SELECT *,
    CASE WHEN regexp_full_match(dt_hora, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN dt_data + TRY_CAST(dt_hora AS TIME) END AS requested_at
FROM atendimentos
