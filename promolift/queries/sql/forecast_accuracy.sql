-- uses: forecast_outcomes
SELECT model_name, count(*) AS n, count(*) FILTER (predicted = binary_lift) AS correct, correct / n AS accuracy,
       greatest(count(*) FILTER (binary_lift), count(*) FILTER (NOT binary_lift)) / n AS majority_accuracy
FROM forecast_outcomes
WHERE predicted IS NOT NULL
GROUP BY model_name
