-- uses: impact_values
SELECT person, run, offer,
       max("after") FILTER (measure = 'offer_daily_spend') AS offer_daily_spend,
       max("after") FILTER (measure = 'no_influence_avg_daily_spend') AS no_influence_avg_daily_spend,
       max("after") FILTER (measure = 'lift') AS lift
FROM impact_values
GROUP BY person, run, offer
