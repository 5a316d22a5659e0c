-- uses: flatten_events
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY event_id))::INT AS seq,
       event_id, person, event, "time", offer, amount
FROM (
    (SELECT 'head' AS side, * FROM flatten_events ORDER BY event_id LIMIT 5)
    UNION ALL
    (SELECT 'tail' AS side, * FROM flatten_events ORDER BY event_id DESC LIMIT 5)
)
