WITH firsts AS (
    SELECT person, min("time") AS first_hour, min("time") FILTER (event = 'offer received') AS first_receipt
    FROM transcript
    WHERE person IS NOT NULL AND "time" >= 0
    GROUP BY person
)
SELECT first_hour, count(*) AS persons, count(*) FILTER (first_receipt = first_hour) AS with_receipt,
       (sum(count(*)) OVER (ORDER BY first_hour))::DOUBLE / (SELECT count(*) FROM firsts) AS cumulative_share
FROM firsts
GROUP BY first_hour
