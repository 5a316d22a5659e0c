-- uses: impact_values
WITH finite AS (
    SELECT measure, stage, x FROM impact_values UNPIVOT (x FOR stage IN ("before", "after")) WHERE isfinite(x)
), marked AS (
    SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS inside
    FROM finite
    JOIN (SELECT measure, stage, quantile_cont(x, [0.25, 0.5, 0.75, 0.98]) AS q FROM finite GROUP BY ALL)
    USING (measure, stage)
), boxes AS (
    SELECT *, unnest(['before', 'after']) AS stage
    FROM (SELECT unnest(['offer_daily_spend', 'no_influence_avg_daily_spend', 'lift']) AS measure)
)
SELECT measure, stage, count(x) AS n, max(q[1]) AS q1, max(q[2]) AS q2, max(q[3]) AS q3, max(q[4]) AS p98,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM boxes LEFT JOIN marked USING (measure, stage)
GROUP BY measure, stage
