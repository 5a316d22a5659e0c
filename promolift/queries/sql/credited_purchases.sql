-- uses: exact_events, influence_hours
-- Every purchase with the smallest offer id that covers it, or null.
SELECT e.event_id, e.person, e."time", e."time" // 24 AS "day", e.amount, min(h.offer) AS offer
FROM exact_events e
LEFT JOIN influence_hours h ON h.person = e.person AND e."time" BETWEEN h.viewed AND h.ended
WHERE e.event = 'transaction' AND e.person IS NOT NULL AND e."time" >= 0
GROUP BY e.event_id, e.person, e."time", e.amount
