-- The bucket once the waiting files have moved to the archive.
WITH moved AS (
    SELECT file_bytes, regexp_full_match(file_path, 'input_data/[^/]*\.json') AS has_moved,
        if(has_moved, regexp_replace(file_path, 'input_data', 'archive'), file_path) AS new_path
    FROM bucket_files
)
SELECT new_path AS file_path, octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
FROM moved
QUALIFY row_number() OVER (PARTITION BY new_path ORDER BY has_moved DESC) = 1
