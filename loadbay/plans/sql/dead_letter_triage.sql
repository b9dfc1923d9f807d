-- Failures by UTC day, kind of error and client version.
WITH lowered AS (
    SELECT *, translate(error_message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS message
    FROM dead_letters
)
SELECT make_timestamp(epoch_us(failed_at))::DATE AS failed_day,
    trim(regexp_replace(regexp_replace(message, '[0-9]+', '#', 'g'), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS error_pattern,
    [pair.value FOR pair IN attributes IF pair.key = 'client_version'][1] AS client_version,
    count(*) AS failures, count(DISTINCT payload_bytes) AS payloads,
    min(failed_at) AS first_at, max(failed_at) AS last_at
FROM lowered
GROUP BY ALL
