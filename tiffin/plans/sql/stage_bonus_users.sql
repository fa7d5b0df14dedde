SELECT id, any_value(order_user_id) AS order_user_id FROM bonussystem_users WHERE id > -1 GROUP BY id
