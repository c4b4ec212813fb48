WITH stays AS (
    SELECT cd_empresa, dt_hora_entrada AS arrival, dt_hora_saida AS departure
    FROM ${site_visits}
    WHERE run_no = 2 AND dt_hora_saida > dt_hora_entrada
),
counted AS (
    SELECT cd_empresa, arrival, (
        SELECT count(*) FROM stays other
        WHERE other.cd_empresa = stay.cd_empresa
            AND other.arrival <= stay.arrival AND stay.arrival < other.departure
    ) AS present
    FROM stays stay
)
SELECT cd_empresa, arrival::DATE AS arrival_date, count(*) AS arrivals,
    max(present) AS peak_present, first(arrival ORDER BY present DESC, arrival) AS peak_at
FROM counted
GROUP BY ALL
