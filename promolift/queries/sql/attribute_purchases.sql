-- uses: credited_purchases
SELECT event_id, person, "time" / 24 AS time_days, "day", amount::DOUBLE AS amount,
       p.offer IS NOT NULL AS influenced, coalesce(p.offer, '0') AS offer
FROM credited_purchases p
