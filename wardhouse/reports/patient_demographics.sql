-- On the last day of a year, everyone has had their birthday.
WITH counts AS (
    SELECT cd_empresa,
        CASE trim(ds_sexo, ' ') WHEN 'F' THEN 'F' WHEN 'f' THEN 'F' WHEN 'M' THEN 'M'
            WHEN 'm' THEN 'M' ELSE 'unknown' END AS sex,
        CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 39 THEN '18-39'
            WHEN age BETWEEN 40 AND 59 THEN '40-59' WHEN age BETWEEN 60 AND 79 THEN '60-79'
            WHEN age BETWEEN 80 AND 115 THEN '80+' ELSE 'unknown' END AS age_band,
        ds_civil, count(*) AS patients
    FROM (SELECT *, 2022 - year(dt_nascimento) AS age FROM ${patient_dimension})
    GROUP BY ALL
)
SELECT *, patients / sum(patients) OVER (PARTITION BY cd_empresa) AS share FROM counts
