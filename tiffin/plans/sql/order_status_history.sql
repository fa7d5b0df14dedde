-- uses: detail_model
, ov AS (
  SELECT object_id, doc_ts, loaded_at, object_value, json_extract_string(object_value, '$.final_status') AS st
  FROM orders_v
),
chg AS (
  SELECT *, lag(st) OVER w AS prev, row_number() OVER w AS rn
  FROM ov WINDOW w AS (PARTITION BY object_id ORDER BY doc_ts, loaded_at, object_value)
),
kept AS (SELECT * FROM chg WHERE rn = 1 OR prev IS DISTINCT FROM st)
SELECT object_id AS order_key,
       (row_number() OVER (PARTITION BY object_id ORDER BY doc_ts, loaded_at, object_value))::INTEGER AS seq,
       st AS status, doc_ts AS status_ts,
       lag(st) OVER (PARTITION BY object_id ORDER BY doc_ts, loaded_at, object_value) AS prev_status
FROM kept
