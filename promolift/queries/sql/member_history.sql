-- uses: exact_events
SELECT event_id, person, row_number() OVER w AS seq, "time", event, offer, e.amount::DOUBLE AS amount,
       coalesce(sum(e.amount) OVER w, 0)::DOUBLE AS spend_so_far
FROM exact_events e
WHERE person = (
    SELECT person FROM transcript WHERE person IS NOT NULL GROUP BY person ORDER BY count(*) DESC, person LIMIT 1
)
WINDOW w AS (ORDER BY "time" NULLS LAST, event_id)
