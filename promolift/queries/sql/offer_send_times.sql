-- uses: exact_events
WITH sent AS (SELECT * FROM exact_events WHERE event = 'offer received' AND "time" IS NOT NULL)
SELECT offer, "time", "time" / 24 AS time_days, receipts, all_receipts,
       (row_number() OVER (PARTITION BY offer ORDER BY receipts DESC, "time"))::INT AS time_rank
FROM (SELECT offer, "time", count(*) AS receipts FROM sent WHERE offer IS NOT NULL GROUP BY ALL)
JOIN (SELECT "time", count(*) AS all_receipts FROM sent GROUP BY ALL) USING ("time")
