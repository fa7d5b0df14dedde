-- uses: detail_model
SELECT order_key, user_id, restaurant_id, restaurant_active_from, order_ts, order_status FROM dim_orders
