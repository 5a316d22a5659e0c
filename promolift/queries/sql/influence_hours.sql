-- uses: offer_events, offer_durations
-- Influence periods in hours, rounded so that equal times compare as equal.
SELECT person, offer, duration,
       round(received, 10) AS received, round(viewed, 10) AS viewed, round(completed, 10) AS completed,
       round(if(completed < received + 24 * duration, completed, received + 24 * duration), 10) AS ended
FROM (
    SELECT person, offer,
           avg("time") FILTER (event = 'offer received') AS received,
           avg("time") FILTER (event = 'offer viewed') AS viewed,
           avg("time") FILTER (event = 'offer completed') AS completed
    FROM offer_events
    GROUP BY person, offer
) LEFT JOIN offer_durations USING (offer)
