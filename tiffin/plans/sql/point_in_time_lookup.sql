-- uses: detail_model
SELECT order_key, line_no::INTEGER AS line_no, product_id, active_from,
       menu_product_name AS product_name, menu_price AS product_price
FROM closed_lines_pv
