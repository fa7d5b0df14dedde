-- uses: detail_model
SELECT delivery_id, courier_id, street_name, house_num, flat_num, delivery_date FROM dim_deliveries
