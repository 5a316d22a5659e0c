SELECT *
FROM (SELECT * FROM transcript UNION ALL BY NAME SELECT * FROM transcript_updates)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no DESC NULLS LAST) = 1
