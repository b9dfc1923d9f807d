-- One row per set of copies in the order table; numbers agree by value.
WITH valued AS (
    SELECT *,
        CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END AS amount_value,
        CASE WHEN regexp_full_match(profit, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(profit AS DOUBLE)) THEN try_cast(profit AS DOUBLE) END AS profit_value,
        CASE WHEN regexp_full_match(quantity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(quantity AS DOUBLE)) THEN try_cast(quantity AS DOUBLE) END AS quantity_value
    FROM order_details
)
SELECT order_id, amount, profit, quantity, category, sub_category, count(*) OVER alike AS copies
FROM valued
WINDOW alike AS (
    PARTITION BY order_id, category, sub_category, amount_value, profit_value, quantity_value,
        if(amount_value IS NULL, amount, NULL), if(profit_value IS NULL, profit, NULL),
        if(quantity_value IS NULL, quantity, NULL)
)
QUALIFY row_number() OVER (alike ORDER BY amount, profit, quantity) = 1
