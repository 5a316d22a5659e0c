-- uses: cap_impact_outliers, profile_features
SELECT "attribute", (floor(x / width) * width)::BIGINT AS band, offer_type, count(*) AS runs,
       count(DISTINCT person) AS persons, avg(lift) AS mean_lift, avg((lift > 1.25 + 1e-9)::INT) AS success_rate
FROM (
    SELECT person, lift, offer_type, unnest(['gender', 'age', 'income', 'months_since_join']) AS "attribute",
           unnest([gender, age, income, months_since_join]) AS x, unnest([1, 10, 20000, 12]) AS width
    FROM cap_impact_outliers JOIN profile_features f ON person = f.id JOIN portfolio p ON offer = p.id
    WHERE lift IS NOT NULL AND offer_type IS NOT NULL
)
GROUP BY ALL
