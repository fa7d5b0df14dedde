-- uses: detail_model
SELECT 'ordersystem_users' AS workflow_key, date_trunc('second', max(doc_ts)) AS new_cursor FROM users_v
UNION ALL SELECT 'ordersystem_restaurants', date_trunc('second', max(doc_ts)) FROM rest_v
UNION ALL SELECT 'ordersystem_orders', date_trunc('second', max(doc_ts)) FROM orders_v
UNION ALL SELECT 'deliverysystem_couriers', date_trunc('second', max(doc_ts)) FROM couriers_v
UNION ALL SELECT 'deliverysystem_deliveries', date_trunc('second', max(doc_ts)) FROM deliveries_v
