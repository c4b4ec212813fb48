-- DuckDB counts edits in bytes, so this holds for names that are ASCII once accents are gone.
WITH keyed AS ${patient_keys}
SELECT a.source_db AS source_a, a.cd_paciente AS patient_a, b.source_db AS source_b,
    b.cd_paciente AS patient_b, dt_nascimento, levenshtein(a.name, b.name)::INTEGER AS distance
FROM keyed a JOIN keyed b USING (dt_nascimento)
WHERE (a.source_db, a.cd_paciente) < (b.source_db, b.cd_paciente) AND distance <= 2
