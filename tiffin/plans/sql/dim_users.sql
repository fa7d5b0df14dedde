-- uses: detail_model
SELECT * FROM dim_users
