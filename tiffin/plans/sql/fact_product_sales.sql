-- uses: detail_model
SELECT * FROM fact_product_sales
