SELECT cd_exame, requested_at, first_at AS integrated_at, by_value_at AS first_signed_at
FROM ${first_signatures} LEFT JOIN ${integrations} ON cd_key = cd_exame
WHERE run_no = 2 AND coalesce(first_at, by_value_at) IS NOT NULL
