-- uses: merged_log
WITH transcript AS (SELECT * FROM merged_log)
SELECT * FROM {offer_impact given transcript}
