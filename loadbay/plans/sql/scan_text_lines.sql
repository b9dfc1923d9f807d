-- Every line of the sales export.
SELECT line_text
FROM sales_csv_lines
