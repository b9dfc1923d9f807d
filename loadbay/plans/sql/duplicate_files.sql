-- Each non-empty file whose bytes an earlier file has.
SELECT file_path,
    first(file_path) OVER (PARTITION BY file_bytes ORDER BY modified_at, file_path) AS original_path,
    octet_length(file_bytes) AS size_bytes,
    count(*) OVER (PARTITION BY file_bytes) AS copies
FROM bucket_files
WHERE octet_length(file_bytes) > 0
QUALIFY file_path != original_path
