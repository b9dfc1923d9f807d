-- Each publisher's runs of messages that lie at most thirty minutes apart.
WITH messages AS (
    SELECT DISTINCT message_id, publisher, publish_time, coalesce(octet_length(payload), 0) AS size
    FROM packed_messages
    WHERE publisher IS NOT NULL
),
gaps AS (
    SELECT *, epoch_us(publish_time) - lag(epoch_us(publish_time)) OVER in_time > 1800000000 AS follows_gap
    FROM messages
    WINDOW in_time AS (PARTITION BY publisher ORDER BY publish_time)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY publisher ORDER BY publish_time) AS session_no
    FROM gaps
)
SELECT publisher, min(publish_time) AS session_start, max(publish_time) AS session_end,
    count(*) AS messages, sum(size)::BIGINT AS payload_bytes
FROM numbered
GROUP BY publisher, session_no
