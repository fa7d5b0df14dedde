-- uses: detail_model
SELECT restaurant_id, date_trunc('month', delivery_date)::DATE AS month_start, count(*) AS deliveries,
       count(*) FILTER (wait < 0) AS impossible,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY wait) FILTER (wait >= 0) AS median_seconds,
       percentile_disc(0.9) WITHIN GROUP (ORDER BY wait) FILTER (wait >= 0) AS p90_seconds,
       max(wait) FILTER (wait >= 0) AS max_seconds
FROM (SELECT restaurant_id, delivery_date, date_diff('second', date_trunc('second', order_ts), delivery_date) AS wait
      FROM fact_order_deliveries JOIN dim_orders USING (order_key) WHERE delivery_date IS NOT NULL)
GROUP BY ALL
