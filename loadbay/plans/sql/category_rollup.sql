-- Amount, profit and margin by sub-category, by category and in total.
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
),
flagged AS (SELECT *, amount_money IS NOT NULL AND profit_money IS NOT NULL AS is_priced FROM orders)
SELECT (2 - grouping(category) - grouping(sub_category))::INTEGER AS depth, category, sub_category,
    count(*) AS lines, count(*) FILTER (is_priced) AS priced_lines,
    coalesce(sum(amount_money) FILTER (is_priced), 0) AS amount,
    coalesce(sum(profit_money) FILTER (is_priced), 0) AS profit,
    profit::DOUBLE / nullif(amount, 0)::DOUBLE AS margin
FROM flagged
GROUP BY ROLLUP (category, sub_category)
