-- uses: offer_impact
SELECT measure, q[1] - 1.5 * (q[2] - q[1]) AS low, q[2] + 1.5 * (q[2] - q[1]) AS high
FROM (
    SELECT measure, quantile_cont(x, [0.25, 0.75]) AS q
    FROM offer_impact UNPIVOT (x FOR measure IN (offer_daily_spend, no_influence_avg_daily_spend, lift))
    WHERE isfinite(x)
    GROUP BY measure
)
