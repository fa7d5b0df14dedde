-- uses: detail_model
SELECT courier_id, courier_name, settlement_year::SMALLINT AS settlement_year,
       settlement_month::SMALLINT AS settlement_month, orders_count, orders_total_sum, rate_avg,
       order_processing_fee, courier_order_sum, courier_tips_sum, courier_reward_sum
FROM courier_ledger
