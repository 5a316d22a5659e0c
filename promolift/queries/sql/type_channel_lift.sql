-- uses: cap_impact_outliers
WITH typed AS (
    SELECT person, lift, offer_type, channels
    FROM cap_impact_outliers JOIN portfolio ON offer = id
    WHERE lift IS NOT NULL
), channelled AS (
    SELECT *, unnest(list_distinct(channels)) AS channel FROM typed
)
SELECT grain, offer_type, channel, count(*) AS runs, count(DISTINCT person) AS persons, avg(lift) AS mean_lift,
       avg((lift > 1.25 + 1e-9)::INT) AS success_rate
FROM (
    SELECT 'type_channel' AS grain, offer_type, channel, person, lift FROM channelled WHERE offer_type IS NOT NULL
    UNION ALL SELECT 'type', offer_type, NULL, person, lift FROM typed WHERE offer_type IS NOT NULL
    UNION ALL SELECT 'channel', NULL, channel, person, lift FROM channelled
    UNION ALL SELECT 'all', NULL, NULL, person, lift FROM typed
)
GROUP BY grain, offer_type, channel
