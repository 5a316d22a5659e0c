-- uses: credited_purchases
SELECT "day", offer, purchases, buyers, total::DOUBLE AS revenue,
       total::DOUBLE / nullif(sum(total) OVER (PARTITION BY "day"), 0)::DOUBLE AS day_share,
       (sum(total) OVER (PARTITION BY offer ORDER BY "day"))::DOUBLE AS revenue_to_date
FROM (
    SELECT "day", coalesce(offer, '0') AS offer, count(*) AS purchases, count(DISTINCT person) AS buyers,
           coalesce(sum(amount), 0) AS total
    FROM credited_purchases
    GROUP BY ALL
)
