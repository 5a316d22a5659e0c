-- uses: judged_lines
SELECT doc ->> 'id' AS id, doc ->> 'offer_type' AS offer_type, (doc ->> 'difficulty')::INT AS difficulty,
       (doc ->> 'reward')::INT AS reward, (doc ->> 'duration')::DOUBLE AS duration,
       (doc -> 'channels')::VARCHAR[] AS channels
FROM judged_lines
WHERE feed = 'portfolio' AND status = 'accepted'
