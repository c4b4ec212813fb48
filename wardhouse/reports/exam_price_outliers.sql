WITH exams AS (
    SELECT source_db, cd_exame, cd_procedimento, cd_plano,
        (coalesce(nr_vl_particular, 0) + coalesce(nr_vl_convenio, 0))::DECIMAL(28, 2) AS billed
    FROM exames
    WHERE run_no = 2 AND cd_procedimento IS NOT NULL
),
usual AS (
    SELECT source_db, cd_procedimento,
        list(billed ORDER BY billed)[(count(*) + 1) // 2] AS median_billed, count(*) AS peers
    FROM exams
    GROUP BY 1, 2
)
SELECT exams.*, median_billed, peers, if(billed > median_billed, 'high', 'low') AS direction
FROM exams JOIN usual USING (source_db, cd_procedimento)
WHERE peers >= 3 AND median_billed > 0
    AND (billed > 3 * median_billed OR 3 * billed < median_billed)
