-- uses: exact_events
SELECT event_id, person, event, "time", "time" / 24 AS time_days, value_label, offer, amount::DOUBLE AS amount
FROM exact_events
