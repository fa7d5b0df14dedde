-- uses: detail_model
, bt AS (
  SELECT 'ordersystem_users' AS t, doc_ts AS b, loaded_at AS a FROM users_v
  UNION ALL SELECT 'ordersystem_restaurants', doc_ts, loaded_at FROM rest_v
  UNION ALL SELECT 'ordersystem_orders',
         coalesce(try_cast(json_extract_string(object_value, '$.date.$date') AS TIMESTAMP),
                  try_cast(json_extract_string(object_value, '$.date') AS TIMESTAMP)), loaded_at FROM orders_v
  UNION ALL SELECT 'deliverysystem_couriers', doc_ts, loaded_at FROM couriers_v
  UNION ALL SELECT 'deliverysystem_deliveries', try_cast(json_extract_string(object_value, '$.delivery_ts') AS TIMESTAMP), loaded_at
         FROM deliveries_v
  UNION ALL SELECT 'bonussystem_events', try_cast(json_extract_string(event_value, '$.order_date') AS TIMESTAMP), event_ts
         FROM events_d
         WHERE event_type = 'bonus_transaction' AND json_valid(event_value)
               AND len(json_keys(event_value)) = len(list_distinct(json_keys(event_value)))
)
SELECT t AS table_name, date_trunc('month', b)::DATE AS month_start, count(*) AS rows,
       count(*) FILTER (WHERE a >= date_trunc('month', b) + INTERVAL 1 MONTH) AS late_rows,
       max(a) AS max_arrival
FROM bt WHERE b IS NOT NULL
GROUP BY ALL
