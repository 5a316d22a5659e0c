-- uses: spend_runs, baseline_spend
SELECT person, run, offer, avg_daily_spend AS offer_daily_spend, no_influence_avg_daily_spend,
       CASE WHEN no_influence_avg_daily_spend <> 0 THEN avg_daily_spend / no_influence_avg_daily_spend
            WHEN avg_daily_spend > 0 THEN 'inf'::DOUBLE
            WHEN avg_daily_spend < 0 THEN '-inf'::DOUBLE END AS lift
FROM spend_runs JOIN baseline_spend USING (person)
WHERE offer IS NOT NULL
