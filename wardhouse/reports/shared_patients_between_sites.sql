WITH seen AS (
    SELECT DISTINCT cd_empresa, regexp_replace(ds_cpf, '[^0-9]', '', 'g') AS person
    FROM ${patient_dimension}
    WHERE length(person) = 11 AND person <> repeat(person[1], 11)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cd_empresa) AS people FROM seen)
SELECT a.cd_empresa AS site_a, b.cd_empresa AS site_b, count(*) AS shared_people,
    a.people AS people_a, b.people AS people_b,
    count(*) / (a.people + b.people - count(*)) AS overlap
FROM sized a JOIN sized b ON a.person = b.person AND a.cd_empresa < b.cd_empresa
GROUP BY a.cd_empresa, b.cd_empresa, a.people, b.people
