-- uses: exact_events
WITH marked AS (
    SELECT *,
           row_number() OVER (PARTITION BY person, event, "time", offer, amount ORDER BY event_id) AS copy_no,
           max("time") OVER (ORDER BY event_id) AS reached
    FROM exact_events
), counted AS (
    SELECT count(*) AS events,
           count(*) FILTER (person IS NULL) AS null_person,
           count(*) FILTER (person IS NOT NULL AND person NOT IN (SELECT id FROM member_profiles)) AS unknown_person,
           count(*) FILTER ("time" IS NULL OR "time" < 0) AS bad_time,
           count(*) FILTER (
               event IS NULL OR event NOT IN ('transaction', 'offer received', 'offer viewed', 'offer completed')
           ) AS unknown_event,
           count(*) FILTER (value_label IS NULL) AS no_payload,
           count(*) FILTER (event = 'transaction' AND amount IS NULL) AS no_amount,
           count(*) FILTER (
               event IN ('offer received', 'offer viewed', 'offer completed')
               AND offer IS NOT NULL AND offer NOT IN (SELECT id FROM portfolio)
           ) AS unknown_offer,
           count(*) FILTER (copy_no > 1) AS "repeat",
           count(*) FILTER (reached > "time") AS late
    FROM marked
)
SELECT fault, row_count, 100 * row_count / nullif(events, 0) AS pct
FROM counted UNPIVOT (row_count FOR fault IN (COLUMNS(* EXCLUDE (events))))
