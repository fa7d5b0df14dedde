-- uses: detail_model
SELECT delivery_id, courier_id, settlement_year, settlement_month, rate, order_total_sum, tier_percent,
       pay_exact::DECIMAL(14,2) AS pay
FROM delivery_pay
