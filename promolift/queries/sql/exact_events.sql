-- Every event with its payload unpacked and its amount as an exact decimal.
SELECT event_id, person, event, "time",
       map_keys("value")[1] AS value_label,
       CASE WHEN event IS DISTINCT FROM 'transaction' THEN map_values("value")[1] END AS offer,
       CASE WHEN event = 'transaction'
             AND regexp_full_match(map_values("value")[1], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(map_values("value")[1] AS DECIMAL(18, 2)) END AS amount
FROM transcript
