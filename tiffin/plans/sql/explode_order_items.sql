-- uses: detail_model
, staged AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY doc_ts DESC, loaded_at DESC, object_value DESC) AS rn
                 FROM orders_v) WHERE rn = 1
)
SELECT s.object_id AS order_key, l.line_no::INTEGER AS line_no,
       coalesce(json_extract_string(l.item, '$.id.$oid'), json_extract_string(l.item, '$.id')) AS product_id,
       json_extract_string(l.item, '$.name') AS product_name,
       try_cast(json_extract_string(l.item, '$.quantity') AS INTEGER) AS quantity,
       try_cast(json_extract_string(l.item, '$.price') AS DECIMAL(19,5)) AS price,
       json_extract_string(s.object_value, '$.final_status') AS final_status
FROM staged s,
     LATERAL (SELECT unnest(json_extract(s.object_value, '$.order_items[*]')) AS item,
                     generate_subscripts(json_extract(s.object_value, '$.order_items[*]'), 1) AS line_no) l
