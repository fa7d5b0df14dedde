SELECT id, any_value(name) AS name, any_value(bonus_percent)::DECIMAL(19,5) AS bonus_percent,
       any_value(min_payment_threshold)::DECIMAL(19,5) AS min_payment_threshold
FROM bonussystem_ranks
WHERE id > -1 AND bonus_percent >= 0 AND min_payment_threshold >= 0
GROUP BY id
