SELECT id, any_value(event_ts) AS event_ts, any_value(event_type) AS event_type, any_value(event_value) AS event_value
FROM bonussystem_events WHERE id > -1 GROUP BY id
