-- uses: detail_model
, dv AS (
  SELECT try_cast(json_extract_string(object_value, '$.delivery_ts') AS TIMESTAMP) AS t,
         lag(try_cast(json_extract_string(object_value, '$.delivery_ts') AS TIMESTAMP))
           OVER (PARTITION BY object_id ORDER BY doc_ts, loaded_at, object_value) AS prev_t
  FROM deliveries_v
),
days AS (
  SELECT coalesce(try_cast(json_extract_string(object_value, '$.date.$date') AS TIMESTAMP),
                  try_cast(json_extract_string(object_value, '$.date') AS TIMESTAMP))::DATE AS d FROM orders_v
  UNION ALL
  SELECT try_cast(json_extract_string(event_value, '$.order_date') AS TIMESTAMP)::DATE
  FROM events_d WHERE json_valid(event_value) AND len(json_keys(event_value)) = len(list_distinct(json_keys(event_value)))
),
months AS (
  SELECT date_trunc('month', t)::DATE AS m FROM dv UNION ALL SELECT date_trunc('month', prev_t)::DATE FROM dv
)
SELECT DISTINCT 'settlement' AS mart, d AS period_start FROM days WHERE d IS NOT NULL
UNION ALL
SELECT DISTINCT 'ledger', m FROM months WHERE m IS NOT NULL
