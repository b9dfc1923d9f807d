-- Every line of the order export.
SELECT line_text
FROM order_export_lines
