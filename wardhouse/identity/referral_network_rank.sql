WITH RECURSIVE edges AS (
    SELECT requester.licence AS sender, performer.licence AS receiver, count(*) AS weight
    FROM exames e
    JOIN atendimentos v USING (source_db, run_no, cd_atendimento)
    JOIN ${licensed_doctors} requester
        ON requester.source_db = e.source_db AND requester.cd_medico = e.cd_medico
    JOIN ${licensed_doctors} performer
        ON performer.source_db = e.source_db AND performer.cd_medico = v.cd_medico
    WHERE e.run_no = 2 AND requester.licence <> performer.licence
    GROUP BY ALL
),
doctors AS (
    SELECT licence,
        (SELECT coalesce(sum(weight), 0) FROM edges WHERE sender = licence)::BIGINT AS referred_out,
        (SELECT coalesce(sum(weight), 0) FROM edges WHERE receiver = licence)::BIGINT
            AS referred_in,
        count(*) OVER () AS n
    FROM (SELECT sender AS licence FROM edges UNION SELECT receiver FROM edges)
),
ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM doctors
    UNION ALL
    SELECT iteration + 1, licence, referred_out, referred_in, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(referred_out = 0, score, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT receiver AS licence, sum(score * weight / referred_out) AS received
        FROM edges JOIN ranks ON sender = licence
        GROUP BY receiver
    ) USING (licence)
    WHERE iteration < 20
)
SELECT licence, referred_out, referred_in, score FROM ranks WHERE iteration = 20
