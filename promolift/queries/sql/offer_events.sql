-- uses: exact_events
SELECT person, offer, event, "time"
FROM exact_events
WHERE person IS NOT NULL AND offer IS NOT NULL AND "time" >= 0
  AND event IN ('offer received', 'offer viewed', 'offer completed')
