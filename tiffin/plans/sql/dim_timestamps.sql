-- uses: detail_model
SELECT DISTINCT order_ts AS ts, year(order_ts)::SMALLINT AS year, month(order_ts)::SMALLINT AS month,
       day(order_ts)::SMALLINT AS day, strftime(order_ts, '%H:%M:%S') AS time, order_ts::DATE AS date
FROM orders_latest WHERE order_ts IS NOT NULL AND year(order_ts) BETWEEN 2022 AND 2499
