-- uses: credited_purchases, influence_hours
SELECT p.offer AS credited_offer, h.offer AS other_offer, count(*) AS purchases, count(DISTINCT p.person) AS buyers,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM credited_purchases p
JOIN influence_hours h ON h.person = p.person AND h.offer <> p.offer AND p."time" BETWEEN h.viewed AND h.ended
GROUP BY ALL
