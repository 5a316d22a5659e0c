-- uses: exact_events
SELECT "time" // 24 AS "day", event, count(*) AS event_count, count(DISTINCT person) AS persons,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM exact_events
WHERE event IS NOT NULL AND "time" >= 0
GROUP BY ALL
