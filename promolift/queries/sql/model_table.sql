-- uses: cap_impact_outliers, clean_profiles, encode_offers
SELECT person, run, offer, no_influence_avg_daily_spend, p.* EXCLUDE (id), o.* EXCLUDE (id), lift,
       (lift > 1.25 + 1e-9) IS TRUE AS binary_lift
FROM cap_impact_outliers JOIN clean_profiles p ON person = p.id JOIN encode_offers o ON offer = o.id
