-- One row per order with its money totals.
WITH orders AS (
    SELECT order_id, category, sub_category,
        CASE WHEN NOT regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
             WHEN try_cast(amount AS DOUBLE) = 0 THEN 0
             WHEN abs(try_cast(amount AS DECIMAL(38, 20))) < 1000000000000000 THEN try_cast(amount AS DECIMAL(20, 2))
        END AS amount_money,
        CASE WHEN NOT regexp_full_match(profit, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
             WHEN try_cast(profit AS DOUBLE) = 0 THEN 0
             WHEN abs(try_cast(profit AS DECIMAL(38, 20))) < 1000000000000000 THEN try_cast(profit AS DECIMAL(20, 2))
        END AS profit_money
    FROM order_details
)
SELECT order_id, count(*) AS lines, count(DISTINCT category) AS categories,
    sum(amount_money) AS amount, sum(profit_money) AS profit, coalesce(sum(profit_money) < 0, false) AS at_loss
FROM orders
WHERE order_id IS NOT NULL
GROUP BY order_id
