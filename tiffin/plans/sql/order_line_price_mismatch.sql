-- uses: detail_model
SELECT order_key, product_id, line_no::INTEGER AS line_no, price::DECIMAL(14,2) AS line_price, menu_price
FROM closed_lines_pv
WHERE price::DECIMAL(14,2) <> menu_price
