-- uses: forecast_outcomes
SELECT model_name, count(*) AS n, avg(abs(lift - predicted_lift)) AS mae,
       CASE WHEN min(lift) < max(lift) THEN 1 - sum(pow(lift - predicted_lift, 2)) / (n * var_pop(lift)) END AS r2
FROM forecast_outcomes
WHERE isfinite(lift) AND isfinite(predicted_lift)
GROUP BY model_name
