-- uses: detail_model
, v AS (
  SELECT 'dim_restaurants' AS dimension, restaurant_id AS key_value, active_from, active_to FROM dim_restaurants
  UNION ALL SELECT 'dim_products', product_id, active_from, active_to FROM dim_products
),
w AS (
  SELECT *, row_number() OVER (PARTITION BY dimension, key_value ORDER BY active_from, active_to) AS i,
         lead(active_from) OVER (PARTITION BY dimension, key_value ORDER BY active_from, active_to) AS nxt
  FROM v
)
SELECT dimension, key_value, count(*)::INTEGER AS versions,
       bool_and((i <> 1 OR active_from = TIMESTAMP '2022-01-01') AND active_from < active_to
                AND CASE WHEN nxt IS NULL THEN active_to = TIMESTAMP '2099-12-31' ELSE active_to = nxt END) AS ok
FROM w GROUP BY dimension, key_value
