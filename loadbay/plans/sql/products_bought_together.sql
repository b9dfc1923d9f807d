-- Pairs of products that share at least two sales.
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
items AS (SELECT DISTINCT sale_no, product FROM sales WHERE quantity > 0 AND sale_no != '' AND product != ''),
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS sales FROM items)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS together, a.sales AS sales_a, b.sales AS sales_b,
    count(*) * (SELECT count(DISTINCT sale_no) FROM items) / (a.sales * b.sales) AS lift
FROM counted a JOIN counted b ON a.sale_no = b.sale_no AND a.product < b.product
GROUP BY a.product, b.product, a.sales, b.sales
HAVING count(*) >= 2
