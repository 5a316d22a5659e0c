-- uses: imported_log
WITH transcript AS (SELECT * FROM imported_log)
SELECT person, event, "time", value_label, offer, amount FROM {flatten_events given transcript}
