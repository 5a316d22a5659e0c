-- uses: merged_impact
SELECT *, (person IN (
    SELECT person FROM transcript_updates
    UNION
    SELECT person FROM transcript WHERE event_id IN (SELECT event_id FROM transcript_updates)
)) IS TRUE AS refreshed
FROM merged_impact
