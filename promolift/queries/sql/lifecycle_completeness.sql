-- uses: influence_hours
SELECT offer, offer IN (SELECT id FROM portfolio) AS in_portfolio, count(*) AS persons,
       count(h.received) AS received, count(h.viewed) AS viewed, count(h.completed) AS completed,
       count(*) FILTER (h.viewed < h.received) AS viewed_before_receipt,
       count(*) FILTER (h.viewed > h.ended) AS viewed_after_end,
       count(*) FILTER (h.viewed <= h.ended) AS can_influence
FROM influence_hours h
GROUP BY offer
