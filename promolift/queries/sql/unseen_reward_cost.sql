-- uses: offer_events, offer_durations
WITH completed AS (
    SELECT c.offer, NOT EXISTS (
        SELECT 1 FROM offer_events v
        WHERE v.event = 'offer viewed' AND v.person = c.person AND v.offer = c.offer AND v."time" <= c."time"
          AND (d.duration IS NULL OR c."time" - v."time" <= 24 * d.duration)
    ) AS is_unseen
    FROM (SELECT DISTINCT * FROM offer_events WHERE event = 'offer completed') c JOIN offer_durations d USING (offer)
)
SELECT p.id AS offer, count(c.offer) AS completions, count(*) FILTER (is_unseen) AS unseen,
       completions * p.reward AS reward_cost, unseen * p.reward AS unseen_cost,
       unseen / nullif(completions, 0) AS unseen_share
FROM portfolio p LEFT JOIN completed c ON c.offer = p.id
GROUP BY p.id, p.reward
