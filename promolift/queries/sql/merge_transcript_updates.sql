-- uses: merged_log
WITH transcript AS (SELECT * FROM merged_log)
SELECT event_id, m.batch_no, f.person, f.event, f."time", value_label, offer, amount
FROM {flatten_events given transcript} f JOIN merged_log m USING (event_id)
