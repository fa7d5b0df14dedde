-- uses: detail_model
, pay AS (
  SELECT delivery_id, courier_id, settlement_year, settlement_month, rate, order_total_sum, tip_sum,
         CASE WHEN rate_sum * 10 < n * 40 THEN greatest(0.05 * order_total_sum, 100)
              WHEN rate <= 4 THEN greatest(0.07 * order_total_sum, 150)
              ELSE greatest(0.10 * order_total_sum, 200) END AS pay_exact
  FROM ledger_tiered
)
SELECT p.courier_id, c.courier_surname || ' ' || c.courier_name AS courier_name,
       p.settlement_year::SMALLINT AS settlement_year, p.settlement_month::SMALLINT AS settlement_month,
       count(*)::INTEGER AS orders_count, sum(p.order_total_sum)::DECIMAL(14,2) AS orders_total_sum,
       (sum(p.rate) * 1.0000 / count(*))::DECIMAL(4,2) AS rate_avg,
       (sum(p.order_total_sum) * 0.25)::DECIMAL(14,2) AS order_processing_fee,
       sum(p.pay_exact)::DECIMAL(14,2) AS courier_order_sum,
       sum(p.tip_sum)::DECIMAL(14,2) AS courier_tips_sum,
       (sum(p.pay_exact) + 0.95 * sum(p.tip_sum))::DECIMAL(14,2) AS courier_reward_sum
FROM pay p LEFT JOIN dim_couriers c ON c.courier_id = p.courier_id
GROUP BY p.courier_id, c.courier_surname, c.courier_name, p.settlement_year, p.settlement_month
