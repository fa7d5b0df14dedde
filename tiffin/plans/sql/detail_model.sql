-- Detail layer over landing tables, in DuckDB SQL: the warehouse's
-- dimensions and facts restated independently of the Spark code, for tests.
-- Valid rows: JSON that parses with no repeated top-level key; exact copies
-- once. Document time: the document's update_ts, else loaded_at. Only
-- documents from 2022-01-01 on are used.
WITH
users_v AS (
  SELECT object_id, object_value, loaded_at,
         coalesce(try_cast(json_extract_string(object_value, '$.update_ts.$date') AS TIMESTAMP),
                  try_cast(json_extract_string(object_value, '$.update_ts') AS TIMESTAMP), loaded_at) AS doc_ts
  FROM (SELECT DISTINCT object_id, object_value, loaded_at FROM ordersystem_users)
  WHERE json_valid(object_value) AND len(json_keys(object_value)) = len(list_distinct(json_keys(object_value)))
),
rest_v AS (
  SELECT object_id, object_value, loaded_at,
         coalesce(try_cast(json_extract_string(object_value, '$.update_ts.$date') AS TIMESTAMP),
                  try_cast(json_extract_string(object_value, '$.update_ts') AS TIMESTAMP), loaded_at) AS doc_ts
  FROM (SELECT DISTINCT object_id, object_value, loaded_at FROM ordersystem_restaurants)
  WHERE json_valid(object_value) AND len(json_keys(object_value)) = len(list_distinct(json_keys(object_value)))
),
orders_v AS (
  SELECT object_id, object_value, loaded_at,
         coalesce(try_cast(json_extract_string(object_value, '$.update_ts.$date') AS TIMESTAMP),
                  try_cast(json_extract_string(object_value, '$.update_ts') AS TIMESTAMP), loaded_at) AS doc_ts
  FROM (SELECT DISTINCT object_id, object_value, loaded_at FROM ordersystem_orders)
  WHERE json_valid(object_value) AND len(json_keys(object_value)) = len(list_distinct(json_keys(object_value)))
),
couriers_v AS (
  SELECT object_id, object_value, loaded_at, loaded_at AS doc_ts
  FROM (SELECT DISTINCT object_id, object_value, loaded_at FROM deliverysystem_couriers)
  WHERE json_valid(object_value) AND len(json_keys(object_value)) = len(list_distinct(json_keys(object_value)))
),
deliveries_v AS (
  SELECT object_id, object_value, loaded_at, loaded_at AS doc_ts
  FROM (SELECT DISTINCT object_id, object_value, loaded_at FROM deliverysystem_deliveries)
  WHERE json_valid(object_value) AND len(json_keys(object_value)) = len(list_distinct(json_keys(object_value)))
),
users_u AS (SELECT * FROM users_v WHERE doc_ts >= TIMESTAMP '2022-01-01'),
rest_u AS (SELECT * FROM rest_v WHERE doc_ts >= TIMESTAMP '2022-01-01'),
orders_u AS (SELECT * FROM orders_v WHERE doc_ts >= TIMESTAMP '2022-01-01'),
couriers_u AS (SELECT * FROM couriers_v WHERE doc_ts >= TIMESTAMP '2022-01-01'),
deliveries_u AS (SELECT * FROM deliveries_v WHERE doc_ts >= TIMESTAMP '2022-01-01'),
dim_users AS (
  SELECT object_id AS user_id,
         json_extract_string(object_value, '$.name') AS user_name,
         json_extract_string(object_value, '$.login') AS user_login
  FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY doc_ts, loaded_at, object_value) AS rn FROM users_u)
  WHERE rn = 1
),
rest_named AS (
  SELECT object_id, object_value, loaded_at, doc_ts, json_extract_string(object_value, '$.name') AS name,
         lag(json_extract_string(object_value, '$.name')) OVER w AS prev_name,
         row_number() OVER w AS rn
  FROM rest_u WINDOW w AS (PARTITION BY object_id ORDER BY doc_ts, loaded_at, object_value)
),
rest_kept AS (
  SELECT object_id, name, doc_ts, loaded_at, object_value,
         CASE WHEN row_number() OVER (PARTITION BY object_id ORDER BY doc_ts, loaded_at, object_value) = 1
              THEN TIMESTAMP '2022-01-01' ELSE doc_ts END AS active_from
  FROM rest_named WHERE rn = 1 OR prev_name IS DISTINCT FROM name
),
dim_restaurants AS (
  SELECT object_id AS restaurant_id, name AS restaurant_name, active_from,
         coalesce(lead(active_from) OVER (PARTITION BY object_id ORDER BY doc_ts, loaded_at, object_value),
                  TIMESTAMP '2099-12-31') AS active_to
  FROM rest_kept
),
menu_items AS (
  SELECT r.object_id AS restaurant_id, r.doc_ts, r.loaded_at, r.object_value, m.item_no,
         coalesce(json_extract_string(m.item, '$._id.$oid'), json_extract_string(m.item, '$._id')) AS product_id,
         json_extract_string(m.item, '$.name') AS product_name,
         try_cast(json_extract_string(m.item, '$.price') AS DECIMAL(19,5)) AS price
  FROM rest_u r,
       LATERAL (SELECT unnest(json_extract(r.object_value, '$.menu[*]')) AS item,
                       generate_subscripts(json_extract(r.object_value, '$.menu[*]'), 1) AS item_no) m
),
menu_versions AS (
  SELECT mi.*, dr.active_from AS restaurant_active_from
  FROM menu_items mi JOIN dim_restaurants dr
    ON dr.restaurant_id = mi.restaurant_id AND dr.active_from <= mi.doc_ts AND mi.doc_ts < dr.active_to
  WHERE mi.price IS NOT NULL AND mi.price >= 0 AND mi.product_id IS NOT NULL
),
product_chg AS (
  SELECT product_id, restaurant_id, restaurant_active_from, product_name,
         price::DECIMAL(14,2) AS product_price, doc_ts, loaded_at, object_value, item_no,
         row_number() OVER w AS rn,
         lag(product_name) OVER w AS p_name, lag(price::DECIMAL(14,2)) OVER w AS p_price,
         lag(restaurant_id) OVER w AS p_rid, lag(restaurant_active_from) OVER w AS p_raf
  FROM menu_versions WINDOW w AS (PARTITION BY product_id ORDER BY doc_ts, loaded_at, object_value, restaurant_id, item_no)
),
product_kept AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY doc_ts, loaded_at, object_value, restaurant_id, item_no) = 1
                 THEN TIMESTAMP '2022-01-01' ELSE doc_ts END AS active_from
  FROM product_chg
  WHERE rn = 1 OR p_name IS DISTINCT FROM product_name OR p_price IS DISTINCT FROM product_price
        OR p_rid IS DISTINCT FROM restaurant_id OR p_raf IS DISTINCT FROM restaurant_active_from
),
dim_products AS (
  SELECT product_id, restaurant_id, restaurant_active_from, product_name, product_price, active_from,
         coalesce(lead(active_from) OVER (PARTITION BY product_id ORDER BY doc_ts, loaded_at, object_value, restaurant_id, item_no),
                  TIMESTAMP '2099-12-31') AS active_to
  FROM product_kept
),
orders_latest AS (
  SELECT object_id, object_value,
         coalesce(json_extract_string(object_value, '$.user.id.$oid'), json_extract_string(object_value, '$.user.id')) AS user_id,
         coalesce(json_extract_string(object_value, '$.restaurant.id.$oid'), json_extract_string(object_value, '$.restaurant.id')) AS restaurant_id,
         coalesce(try_cast(json_extract_string(object_value, '$.date.$date') AS TIMESTAMP),
                  try_cast(json_extract_string(object_value, '$.date') AS TIMESTAMP)) AS order_ts,
         json_extract_string(object_value, '$.final_status') AS final_status
  FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY doc_ts DESC, loaded_at DESC, object_value DESC) AS rn FROM orders_u)
  WHERE rn = 1
),
dim_orders AS (
  SELECT o.object_id AS order_key, o.user_id, o.restaurant_id, dr.active_from AS restaurant_active_from,
         o.order_ts, o.final_status AS order_status
  FROM orders_latest o
  JOIN dim_users u ON u.user_id = o.user_id
  JOIN dim_restaurants dr ON dr.restaurant_id = o.restaurant_id AND dr.active_from <= o.order_ts AND o.order_ts < dr.active_to
  WHERE year(o.order_ts) BETWEEN 2022 AND 2499
),
closed_lines AS (
  SELECT d.order_key, d.order_ts, l.line_no,
         coalesce(json_extract_string(l.item, '$.id.$oid'), json_extract_string(l.item, '$.id')) AS product_id,
         try_cast(json_extract_string(l.item, '$.quantity') AS INTEGER) AS quantity,
         try_cast(json_extract_string(l.item, '$.price') AS DECIMAL(19,5)) AS price
  FROM dim_orders d JOIN orders_latest o ON o.object_id = d.order_key,
       LATERAL (SELECT unnest(json_extract(o.object_value, '$.order_items[*]')) AS item,
                       generate_subscripts(json_extract(o.object_value, '$.order_items[*]'), 1) AS line_no) l
  WHERE d.order_status = 'CLOSED'
),
closed_lines_pv AS (
  SELECT c.*, p.active_from, p.product_name AS menu_product_name, p.product_price AS menu_price
  FROM closed_lines c JOIN dim_products p
    ON p.product_id = c.product_id AND p.active_from <= c.order_ts AND c.order_ts < p.active_to
),
events_d AS (
  SELECT id, any_value(event_ts) AS event_ts, any_value(event_type) AS event_type, any_value(event_value) AS event_value
  FROM bonussystem_events GROUP BY id
),
bonus_payments AS (
  SELECT e.id,
         coalesce(json_extract_string(e.event_value, '$.order_id.$oid'), json_extract_string(e.event_value, '$.order_id')) AS order_id,
         coalesce(json_extract_string(p.item, '$.product_id.$oid'), json_extract_string(p.item, '$.product_id')) AS product_id,
         try_cast(json_extract_string(p.item, '$.bonus_payment') AS DECIMAL(19,5)) AS bonus_payment,
         try_cast(json_extract_string(p.item, '$.bonus_grant') AS DECIMAL(19,5)) AS bonus_grant,
         try_cast(json_extract_string(p.item, '$.product_cost') AS DECIMAL(19,5)) AS product_cost
  FROM events_d e, LATERAL (SELECT unnest(json_extract(e.event_value, '$.product_payments[*]')) AS item) p
  WHERE e.event_type = 'bonus_transaction' AND json_valid(e.event_value)
        AND len(json_keys(e.event_value)) = len(list_distinct(json_keys(e.event_value)))
),
bonus_lines AS (
  SELECT order_id, product_id, sum(bonus_payment)::DECIMAL(19,5) AS bonus_payment,
         sum(bonus_grant)::DECIMAL(19,5) AS bonus_grant, count(DISTINCT id) AS events
  FROM bonus_payments GROUP BY order_id, product_id
),
fact_product_sales AS (
  SELECT s.order_key, s.product_id, s.product_count::INTEGER AS product_count,
         s.price::DECIMAL(14,2) AS product_price, s.total::DECIMAL(14,2) AS total_sum,
         coalesce(b.bonus_payment, 0)::DECIMAL(14,2) AS bonus_payment,
         coalesce(b.bonus_grant, 0)::DECIMAL(14,2) AS bonus_grant
  FROM (SELECT order_key, product_id, sum(quantity) AS product_count, max(price) AS price,
               sum(quantity * price) AS total
        FROM closed_lines_pv WHERE quantity IS NOT NULL AND price IS NOT NULL
        GROUP BY order_key, product_id) s
  LEFT JOIN bonus_lines b ON b.order_id = s.order_key AND b.product_id = s.product_id
),
couriers_split AS (
  SELECT object_id, loaded_at, object_value, doc_ts,
         string_split(json_extract_string(object_value, '$.name'), ' ') AS tok
  FROM couriers_u
),
dim_couriers AS (
  SELECT object_id AS courier_id, tok[1] AS courier_name, tok[2] AS courier_surname
  FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY doc_ts DESC, loaded_at DESC, object_value DESC) AS rn
        FROM couriers_split
        WHERE len(tok) >= 2 AND length(object_id) <= 24 AND length(tok[1]) <= 255 AND length(tok[2]) <= 255)
  WHERE rn = 1
),
deliveries_latest AS (
  SELECT object_id, object_value,
         coalesce(json_extract_string(object_value, '$.order_id.$oid'), json_extract_string(object_value, '$.order_id')) AS order_id,
         coalesce(json_extract_string(object_value, '$.courier_id.$oid'), json_extract_string(object_value, '$.courier_id')) AS courier_id,
         try_cast(json_extract_string(object_value, '$.delivery_ts') AS TIMESTAMP) AS delivery_ts,
         try_cast(json_extract_string(object_value, '$.rate') AS SMALLINT) AS rate,
         try_cast(json_extract_string(object_value, '$.sum') AS DECIMAL(19,5)) AS sum,
         try_cast(json_extract_string(object_value, '$.tip_sum') AS DECIMAL(19,5)) AS tip_sum,
         string_split(json_extract_string(object_value, '$.address'), ',') AS atok
  FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY doc_ts DESC, loaded_at DESC, object_value DESC) AS rn FROM deliveries_u)
  WHERE rn = 1
),
deliveries_addr AS (
  SELECT *, atok[1] AS street_name, try_cast(atok[2] AS SMALLINT) AS house_num,
         try_cast(substr(atok[3], 5) AS SMALLINT) AS flat_num
  FROM deliveries_latest
),
dim_addresses AS (
  SELECT DISTINCT street_name, house_num, flat_num FROM deliveries_addr
  WHERE street_name IS NOT NULL AND house_num IS NOT NULL AND flat_num IS NOT NULL AND length(street_name) <= 255
),
dim_deliveries AS (
  SELECT d.object_id AS delivery_id, d.courier_id, d.street_name, d.house_num, d.flat_num,
         date_trunc('second', d.delivery_ts) AS delivery_date
  FROM deliveries_addr d JOIN dim_couriers c ON c.courier_id = d.courier_id
  WHERE d.street_name IS NOT NULL AND d.house_num IS NOT NULL AND d.flat_num IS NOT NULL
        AND length(d.street_name) <= 255 AND length(d.object_id) <= 24 AND d.delivery_ts IS NOT NULL
),
fact_order_deliveries AS (
  SELECT dd.delivery_id, dl.order_id AS order_key, dd.delivery_date, dl.rate,
         dl.sum::DECIMAL(14,2) AS order_total_sum, dl.tip_sum::DECIMAL(14,2) AS tip_sum
  FROM dim_deliveries dd JOIN deliveries_latest dl ON dl.object_id = dd.delivery_id
  WHERE dl.order_id IN (SELECT order_key FROM dim_orders)
        AND dl.rate IS NOT NULL AND dl.sum IS NOT NULL AND dl.tip_sum IS NOT NULL
        AND dl.rate >= 0 AND dl.sum >= 0 AND dl.tip_sum >= 0
),
ledger_rows AS (
  SELECT f.*, dd.courier_id, year(f.delivery_date) AS settlement_year, month(f.delivery_date) AS settlement_month
  FROM fact_order_deliveries f JOIN dim_deliveries dd ON dd.delivery_id = f.delivery_id
),
ledger_groups AS (
  SELECT courier_id, settlement_year, settlement_month, count(*) AS n, sum(rate)::BIGINT AS rate_sum
  FROM ledger_rows GROUP BY ALL
),
ledger_tiered AS (
  SELECT r.*, g.n, g.rate_sum,
         CASE WHEN g.rate_sum * 10 < g.n * 40 THEN 5 WHEN g.rate_sum * 10 < g.n * 45 THEN 7
              WHEN g.rate_sum * 10 < g.n * 49 THEN 8 ELSE 10 END AS tier_percent
  FROM ledger_rows r JOIN ledger_groups g USING (courier_id, settlement_year, settlement_month)
),
delivery_pay AS (
  SELECT delivery_id, courier_id, settlement_year::SMALLINT AS settlement_year,
         settlement_month::SMALLINT AS settlement_month, rate, order_total_sum, tier_percent,
         greatest(tier_percent * order_total_sum * 0.01,
                  CASE tier_percent WHEN 5 THEN 100 WHEN 7 THEN 150 WHEN 8 THEN 175 ELSE 200 END) AS pay_exact
  FROM ledger_tiered
),
courier_ledger AS (
  SELECT p.courier_id, c.courier_surname || ' ' || c.courier_name AS courier_name,
         p.settlement_year, p.settlement_month, count(*)::INTEGER AS orders_count,
         sum(p.order_total_sum)::DECIMAL(14,2) AS orders_total_sum,
         (sum(p.rate) * 1.0000 / count(*))::DECIMAL(4,2) AS rate_avg,
         (sum(p.order_total_sum) * 0.25)::DECIMAL(14,2) AS order_processing_fee,
         sum(p.pay_exact)::DECIMAL(14,2) AS courier_order_sum,
         sum(f.tip_sum)::DECIMAL(14,2) AS courier_tips_sum,
         (sum(p.pay_exact) + 0.95 * sum(f.tip_sum))::DECIMAL(14,2) AS courier_reward_sum,
         any_value(p.tier_percent) AS tier_percent
  FROM delivery_pay p JOIN fact_order_deliveries f USING (delivery_id)
  LEFT JOIN dim_couriers c ON c.courier_id = p.courier_id
  GROUP BY p.courier_id, c.courier_surname, c.courier_name, p.settlement_year, p.settlement_month
),
settlement_base AS (
  SELECT d.restaurant_id, d.restaurant_active_from, d.order_ts::DATE AS settlement_date, d.order_key,
         s.order_key AS sales_key, s.total_sum, s.bonus_payment, s.bonus_grant
  FROM dim_orders d LEFT JOIN fact_product_sales s ON s.order_key = d.order_key
  WHERE d.order_status = 'CLOSED'
),
settlement_agg AS (
  SELECT restaurant_id, restaurant_active_from, settlement_date,
         count(DISTINCT sales_key) AS orders_count,
         coalesce(sum(total_sum), 0) AS total,
         coalesce(sum(bonus_payment), 0) AS paid,
         coalesce(sum(bonus_grant), 0) AS granted
  FROM settlement_base GROUP BY ALL
)
