-- uses: credited_purchases
SELECT person, count(*) AS purchases, count(DISTINCT offer) AS offers, coalesce(sum(amount), 0)::DOUBLE AS total_spend
FROM credited_purchases
GROUP BY person
HAVING count(offer) = count(*)
