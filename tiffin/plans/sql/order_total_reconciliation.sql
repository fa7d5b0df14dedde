-- uses: detail_model
, ol AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY doc_ts DESC, loaded_at DESC, object_value DESC) AS rn
                 FROM orders_v) WHERE rn = 1
),
dl AS (
  SELECT object_id,
         coalesce(json_extract_string(object_value, '$.order_id.$oid'), json_extract_string(object_value, '$.order_id')) AS order_id,
         try_cast(json_extract_string(object_value, '$.sum') AS DECIMAL(19,5)) AS total
  FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY doc_ts DESC, loaded_at DESC, object_value DESC) AS rn
        FROM deliveries_v) WHERE rn = 1
),
lines AS (
  SELECT o.object_id,
         try_cast(json_extract_string(l.item, '$.quantity') AS INTEGER) * try_cast(json_extract_string(l.item, '$.price') AS DECIMAL(19,5)) AS cost
  FROM ol o, LATERAL (SELECT unnest(json_extract(o.object_value, '$.order_items[*]')) AS item) l
),
lt AS (SELECT object_id, coalesce(sum(cost), 0) AS total FROM lines GROUP BY object_id)
SELECT d.object_id AS delivery_id, d.order_id, d.total::DECIMAL(19,5) AS delivery_sum,
       coalesce(lt.total, 0)::DECIMAL(19,5) AS lines_total,
       (d.total - coalesce(lt.total, 0))::DECIMAL(19,5) AS diff
FROM dl d JOIN ol o ON o.object_id = d.order_id
LEFT JOIN lt ON lt.object_id = d.order_id
WHERE d.total - coalesce(lt.total, 0) <> 0
