-- Payloads that failed at three or more different times.
SELECT sha256(payload_bytes) AS payload_sha256, octet_length(payload_bytes) AS size_bytes,
    count(DISTINCT failed_at) AS attempts, min(failed_at) AS first_at, max(failed_at) AS last_at,
    first(error_message ORDER BY failed_at DESC, error_message) FILTER (error_message IS NOT NULL) AS last_error
FROM dead_letters
GROUP BY payload_bytes
HAVING attempts >= 3
