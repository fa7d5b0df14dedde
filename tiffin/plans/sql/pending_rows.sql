-- uses: detail_model
, order_missing AS (
  SELECT o.object_id AS entity_key,
         (o.user_id NOT IN (SELECT user_id FROM dim_users) OR o.user_id IS NULL) AS no_user,
         NOT EXISTS (SELECT 1 FROM dim_restaurants r WHERE r.restaurant_id = o.restaurant_id
                     AND r.active_from <= o.order_ts AND o.order_ts < r.active_to) AS no_version,
         (o.order_ts IS NULL OR year(o.order_ts) NOT BETWEEN 2022 AND 2499) AS no_time
  FROM orders_latest o
),
deliv AS (
  SELECT * FROM deliveries_addr WHERE length(object_id) <= 24 AND delivery_ts IS NOT NULL
)
SELECT DISTINCT * FROM (
  SELECT 'order' AS entity, entity_key, 'user' AS missing FROM order_missing WHERE no_user
  UNION ALL SELECT 'order', entity_key, 'restaurant_version' FROM order_missing WHERE no_version
  UNION ALL SELECT 'order', entity_key, 'timestamp' FROM order_missing WHERE no_time
  UNION ALL SELECT 'delivery', object_id, 'courier' FROM deliv d
         WHERE NOT EXISTS (SELECT 1 FROM dim_couriers c WHERE c.courier_id = d.courier_id)
  UNION ALL SELECT 'delivery', object_id, 'address' FROM deliv
         WHERE street_name IS NULL OR house_num IS NULL OR flat_num IS NULL OR length(street_name) > 255
  UNION ALL SELECT 'delivery', object_id, 'order' FROM deliv d
         WHERE NOT EXISTS (SELECT 1 FROM dim_orders o WHERE o.order_key = d.order_id)
  UNION ALL SELECT 'order_line', c.order_key || '|' || c.product_id, 'product_version' FROM closed_lines c
         WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = c.product_id
                           AND p.active_from <= c.order_ts AND c.order_ts < p.active_to)
)
