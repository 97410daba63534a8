SELECT file_id, run_id, source_uf, octet_length(payload) AS size_bytes,
    first_value(file_id) OVER same_bytes AS original_file_id,
    first_value(run_id) OVER same_bytes AS original_run_id,
    run_id <> first_value(run_id) OVER same_bytes AS stale
FROM raw_files
WHERE http_status = 200 AND octet_length(payload) > 200
WINDOW same_bytes AS (PARTITION BY source_uf, payload ORDER BY run_id, file_id)
QUALIFY row_number() OVER same_bytes > 1
