-- uses: offer_events, offer_durations
WITH receipts AS (
    SELECT person, offer, "time" AS received_hour, "time" + 24 * duration AS expiry_hour,
           lead("time") OVER (PARTITION BY person, offer ORDER BY "time") AS next_hour
    FROM (SELECT DISTINCT * FROM offer_events WHERE event = 'offer received') JOIN offer_durations USING (offer)
    WHERE duration IS NOT NULL
)
SELECT r.person, r.offer, received_hour,
       min(e."time") FILTER (e.event = 'offer viewed') AS viewed_hour,
       min(e."time") FILTER (e.event = 'offer completed') AS completed_hour,
       expiry_hour, coalesce(completed_hour, expiry_hour) AS end_hour
FROM receipts r
LEFT JOIN offer_events e
  ON e.person = r.person AND e.offer = r.offer AND e."time" BETWEEN received_hour AND least(expiry_hour, next_hour - 1)
GROUP BY r.person, r.offer, received_hour, expiry_hour
