-- uses: offer_impact
SELECT person, count(DISTINCT offer) AS offers, count(*) AS runs, max(lift) AS max_lift, no_influence_avg_daily_spend
FROM offer_impact
WHERE no_influence_avg_daily_spend > 0
GROUP BY person, no_influence_avg_daily_spend
HAVING offers >= 2 AND bool_and(lift < 1 - 1e-9)
