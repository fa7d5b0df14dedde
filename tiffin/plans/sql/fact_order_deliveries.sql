-- uses: detail_model
SELECT * FROM fact_order_deliveries
