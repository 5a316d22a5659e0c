-- uses: forecast_outcomes
-- The Mann-Whitney statistic, from mid-ranks.
SELECT model_name, count(*) FILTER (binary_lift) AS positives, count(*) FILTER (NOT binary_lift) AS negatives,
       (sum(mid_rank) FILTER (binary_lift) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT model_name, binary_lift, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM forecast_outcomes
    WHERE probability IS NOT NULL
    WINDOW w AS (PARTITION BY model_name ORDER BY probability)
)
GROUP BY model_name
