-- The patient extract of every run.
SELECT DISTINCT p.cd_paciente, p.ds_paciente, p.dt_nascimento, p.ds_cpf, p.ds_sexo,
    coalesce(MAP {
        '1': 'SOLTEIRO(A)', '2': 'CASADO(A)', '3': 'DIVORCIADO(A)',
        '4': 'DESQUITADO(A)', '5': 'SEPARADO(A)', '6': 'VIUVO(A)'
    }[p.ds_civil], 'OUTRO(A)') AS ds_civil,
    p.nr_peso, p.nr_altura, p.ds_cidade, p.ds_estado, p.ds_profissao, v.cd_empresa,
    p.run_no, v.clear_first
FROM pacientes p
JOIN ${site_visits} v USING (source_db, run_no, cd_paciente)
