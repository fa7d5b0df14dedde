-- uses: detail_model
SELECT date_trunc('month', order_ts)::DATE AS month_start, restaurant_id, hour(order_ts)::INTEGER AS order_hour,
       count(DISTINCT order_key) AS orders, count(DISTINCT user_id) AS customers, sum(product_count)::BIGINT AS items,
       sum(total_sum)::DECIMAL(19,2) AS sales_total, sum(bonus_payment)::DECIMAL(19,2) AS bonus_payment,
       sum(bonus_grant)::DECIMAL(19,2) AS bonus_grant
FROM fact_product_sales JOIN dim_orders USING (order_key)
GROUP BY CUBE (date_trunc('month', order_ts)::DATE, restaurant_id, hour(order_ts)::INTEGER)
