-- One row per line of each text delivery.
WITH split AS (
    SELECT message_id, regexp_split_to_array(regexp_replace(coalesce(body, ''), '(\r?\n)+$', ''), '\r?\n') AS lines
    FROM text_messages
    WHERE NOT regexp_full_match(coalesce(body, ''), '(\r?\n)+')
)
SELECT message_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line_text
FROM split
