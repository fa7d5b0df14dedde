-- uses: detail_model
SELECT settlement_year::SMALLINT AS settlement_year, settlement_month::SMALLINT AS settlement_month, tier_percent,
       count(*)::BIGINT AS couriers, sum(orders_count)::BIGINT AS deliveries,
       sum(courier_order_sum)::DECIMAL(14,2) AS courier_order_sum
FROM courier_ledger GROUP BY ALL
