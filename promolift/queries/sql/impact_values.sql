-- uses: offer_impact, impact_fences
-- One row per run and measure, with the value before and after capping.
SELECT person, run, offer, measure, x AS "before",
       CASE WHEN x < low THEN low WHEN x > high THEN high ELSE x END AS "after"
FROM (FROM offer_impact UNPIVOT (x FOR measure IN (offer_daily_spend, no_influence_avg_daily_spend, lift)))
LEFT JOIN impact_fences USING (measure)
