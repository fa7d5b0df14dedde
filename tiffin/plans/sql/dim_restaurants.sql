-- uses: detail_model
SELECT * FROM dim_restaurants
