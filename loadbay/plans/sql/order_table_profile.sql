-- Nulls, numbers, distinct values and extremes of each column of the order table.
WITH counts AS (
    SELECT column_name, value, count(*) AS copies,
        CASE WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS number
    FROM order_details
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, amount, profit, quantity, category, sub_category))
    GROUP BY column_name, value
    UNION ALL
    SELECT unnest(['order_id', 'amount', 'profit', 'quantity', 'category', 'sub_category']), NULL, 0, NULL
)
SELECT column_name,
    sum(if(value IS NULL, copies, 0))::BIGINT AS nulls,
    sum(if(value = '', copies, 0))::BIGINT AS empties,
    sum(if(number IS NOT NULL, copies, 0))::BIGINT AS numerics,
    count(value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    min(number) AS min_number,
    max(number) AS max_number,
    first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(copies) FILTER (value IS NOT NULL) AS top_count
FROM counts
GROUP BY column_name
