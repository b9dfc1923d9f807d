-- Lines, units and revenue per day and product.
WITH split AS (
    SELECT string_split(rtrim(line_text, ','), ',') AS fields, trim(fields[4], ' ') AS price
    FROM sales_csv_lines
),
sales AS (
    SELECT fields[1] AS sale_no, fields[2] AS product, try_cast(fields[3] AS INTEGER) AS quantity, price,
        fields[5] AS sold_at
    FROM split
    WHERE len(fields) >= 5
        AND regexp_full_match(fields[3], '[+-]?[0-9]+') AND quantity IS NOT NULL
        AND regexp_full_match(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(price AS DOUBLE))
),
priced AS (
    SELECT product, quantity,
        CASE WHEN regexp_matches(sold_at, '^[0-9]{2}/[0-9]{2}/[0-9]{2}( |$)')
             THEN try_cast('20' || sold_at[7:8] || '-' || sold_at[1:2] || '-' || sold_at[4:5] AS DATE)
        END AS sale_day,
        CASE WHEN NOT regexp_full_match(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
             WHEN try_cast(price AS DOUBLE) = 0 THEN 0
             WHEN abs(try_cast(price AS DECIMAL(38, 20))) < 1000000000000000 THEN try_cast(price AS DECIMAL(20, 2))
        END AS money
    FROM sales
    WHERE money IS NOT NULL
)
SELECT sale_day, product, count(*) AS lines, sum(quantity)::BIGINT AS units,
    sum(quantity * money)::DECIMAL(38, 2) AS revenue
FROM priced
GROUP BY ALL
