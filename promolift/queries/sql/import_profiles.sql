-- uses: judged_lines
SELECT doc ->> 'id' AS id, doc ->> 'gender' AS gender, (doc ->> 'age')::INT AS age,
       (doc ->> 'income')::DOUBLE AS income,
       (doc ->> 'became_member_on')::INT AS became_member_on
FROM judged_lines
WHERE feed = 'profile' AND status = 'accepted'
