-- uses: credited_purchases
-- Spend runs with their spend as an exact decimal.
WITH starts AS (
    SELECT *, row_number() OVER w = 1 OR offer IS DISTINCT FROM lag(offer) OVER w AS starts_run
    FROM credited_purchases
    WINDOW w AS (PARTITION BY person ORDER BY "time", event_id)
), numbered AS (
    SELECT *, (sum(starts_run::INT) OVER (PARTITION BY person ORDER BY "time", event_id))::BIGINT AS run
    FROM starts
)
SELECT person, run, offer, count(*) AS purchases, coalesce(sum(amount), 0) AS total_spend, max("day") AS last_day,
       max("day") - lag(max("day"), 1, 0) OVER (PARTITION BY person ORDER BY run) + 1 AS "days"
FROM numbered
GROUP BY person, run, offer
