-- uses: influence_hours, credited_purchases
WITH owners AS (
    SELECT person, "hour", min(offer) AS offer
    FROM (
        SELECT person, offer,
               unnest(generate_series(
                   ceil(viewed)::BIGINT, least(floor(ended), (SELECT max("time") FROM transcript))::BIGINT
               )) AS "hour"
        FROM influence_hours
        WHERE viewed <= ended
    )
    GROUP BY person, "hour"
), owned AS (
    SELECT person, offer, count(*) AS offer_hours,
           ((SELECT max("time") FROM transcript) + 1 - sum(count(*)) OVER (PARTITION BY person))::BIGINT AS free_hours
    FROM owners
    GROUP BY person, offer
), spent AS (
    SELECT person, offer, sum(amount)::DOUBLE AS spend FROM credited_purchases GROUP BY person, offer
)
SELECT o.person, o.offer, offer_hours, coalesce(s.spend, 0) AS offer_spend,
       free_hours, coalesce(f.spend, 0) AS free_spend,
       (offer_spend / offer_hours) / (nullif(free_spend, 0) / nullif(free_hours, 0)) AS lift
FROM owned o
LEFT JOIN spent s ON s.person = o.person AND s.offer = o.offer
LEFT JOIN (FROM spent WHERE offer IS NULL) f ON f.person = o.person
