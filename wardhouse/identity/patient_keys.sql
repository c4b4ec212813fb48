-- The current run's patient records with their name and tax keys.
SELECT source_db, cd_paciente, dt_nascimento,
    nullif(trim(regexp_replace(upper(strip_accents(ds_paciente)), ' +', ' ', 'g'), ' '), '')
        AS name,
    if(length(digits) = 11 AND digits <> repeat(digits[1], 11), digits, NULL) AS tax
FROM (SELECT *, regexp_replace(ds_cpf, '[^0-9]', '', 'g') AS digits FROM pacientes)
WHERE run_no = 2
