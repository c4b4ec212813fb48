SELECT if(dt_log < TIMESTAMP '2022-07-01', 1, 2) AS batch_no,
    date_trunc('month', dt_log)::DATE AS month_start, ds_table, count(*) AS stored_rows,
    count(DISTINCT (cd_key, dt_log, ds_operation, ds_field, ds_after)) AS distinct_rows,
    coalesce(sum(length(ds_after)), 0)::BIGINT AS text_chars
FROM audit_log
GROUP BY ALL
