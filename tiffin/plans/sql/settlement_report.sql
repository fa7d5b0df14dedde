-- uses: detail_model
SELECT a.restaurant_id, a.restaurant_active_from, r.restaurant_name, a.settlement_date,
       a.orders_count::INTEGER AS orders_count,
       a.total::DECIMAL(14,2) AS orders_total_sum,
       a.paid::DECIMAL(14,2) AS orders_bonus_payment_sum,
       a.granted::DECIMAL(14,2) AS orders_bonus_granted_sum,
       (0.25 * a.total)::DECIMAL(14,2) AS order_processing_fee,
       greatest(0.75 * a.total - a.paid, 0)::DECIMAL(14,2) AS restaurant_reward_sum
FROM settlement_agg a
LEFT JOIN dim_restaurants r ON r.restaurant_id = a.restaurant_id AND r.active_from = a.restaurant_active_from
