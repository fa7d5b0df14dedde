-- uses: detail_model
, items AS (
  SELECT r.object_id AS restaurant_id, r.doc_ts, r.loaded_at, r.object_value, m.item_no,
         coalesce(json_extract_string(m.item, '$._id.$oid'), json_extract_string(m.item, '$._id')) AS product_id,
         try_cast(json_extract_string(m.item, '$.price') AS DECIMAL(19,5)) AS price
  FROM rest_v r,
       LATERAL (SELECT unnest(json_extract(r.object_value, '$.menu[*]')) AS item,
                       generate_subscripts(json_extract(r.object_value, '$.menu[*]'), 1) AS item_no) m
),
chg AS (
  SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS rn
  FROM items WHERE product_id IS NOT NULL
  WINDOW w AS (PARTITION BY product_id ORDER BY doc_ts, loaded_at, object_value, restaurant_id, item_no)
),
kept AS (SELECT * FROM chg WHERE rn = 1 OR prev IS DISTINCT FROM price)
SELECT product_id, restaurant_id,
       (row_number() OVER w)::INTEGER AS seq,
       price,
       doc_ts AS valid_from,
       (price - lag(price) OVER w)::DECIMAL(19,5) AS change
FROM kept
WINDOW w AS (PARTITION BY product_id ORDER BY doc_ts, loaded_at, object_value, restaurant_id, item_no)
