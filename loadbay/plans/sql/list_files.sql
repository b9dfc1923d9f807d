-- The files that wait in the inbox.
SELECT file_path, octet_length(file_bytes) AS size_bytes
FROM bucket_files
WHERE regexp_full_match(file_path, 'input_data/[^/]*\.json')
