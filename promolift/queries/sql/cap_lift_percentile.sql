-- uses: offer_impact
SELECT person, run, offer, lift, CASE WHEN lift > cap THEN cap ELSE lift END AS capped_lift
FROM offer_impact, (SELECT quantile_cont(lift, 0.98) AS cap FROM offer_impact WHERE isfinite(lift))
