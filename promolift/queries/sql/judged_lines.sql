-- Every raw line with its status, and as JSON if it is one object.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text::JSON END AS doc
    FROM feed_lines
), expected(feed, field, kind) AS (
    VALUES ('portfolio', 'id', 'text'), ('portfolio', 'offer_type', 'text'), ('portfolio', 'difficulty', 'int'),
           ('portfolio', 'reward', 'int'), ('portfolio', 'duration', 'number'), ('portfolio', 'channels', 'texts'),
           ('profile', 'id', 'text'), ('profile', 'gender', 'text'), ('profile', 'age', 'int'),
           ('profile', 'income', 'number'), ('profile', 'became_member_on', 'int'),
           ('transcript', 'person', 'text'), ('transcript', 'event', 'text'), ('transcript', 'time', 'bigint'),
           ('transcript', 'value', 'object')
), mistyped AS (
    SELECT DISTINCT line_id, true AS is_mistyped
    FROM (SELECT line_id, kind, doc -> field AS held, json_type(held) AS found FROM parsed JOIN expected USING (feed))
    WHERE found <> 'NULL' AND NOT CASE kind
        WHEN 'text' THEN found = 'VARCHAR'
        WHEN 'int' THEN found IN ('BIGINT', 'UBIGINT') AND TRY_CAST(held AS INT) IS NOT NULL
        WHEN 'bigint' THEN found IN ('BIGINT', 'UBIGINT') AND TRY_CAST(held AS BIGINT) IS NOT NULL
        WHEN 'number' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'texts' THEN found = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(held, '$[*]'))
        WHEN 'object' THEN found = 'OBJECT' END
)
SELECT *,
       CASE WHEN feed NOT IN ('portfolio', 'profile', 'transcript') THEN 'unknown feed'
            WHEN doc IS NULL THEN 'not a JSON object'
            WHEN is_mistyped THEN 'wrong type' END AS reason,
       CASE WHEN line_text IS NULL OR regexp_full_match(line_text, '\s*') THEN 'skipped'
            WHEN reason IS NULL THEN 'accepted'
            ELSE 'rejected' END AS status
FROM parsed LEFT JOIN mistyped USING (line_id)
