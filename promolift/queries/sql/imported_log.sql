-- uses: judged_lines
SELECT line_id AS event_id, doc ->> 'person' AS person, doc ->> 'event' AS event, (doc ->> 'time')::BIGINT AS "time",
       (doc -> 'value')::MAP(VARCHAR, VARCHAR) AS "value"
FROM judged_lines
WHERE feed = 'transcript' AND status = 'accepted'
