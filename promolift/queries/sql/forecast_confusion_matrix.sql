-- uses: forecast_outcomes
SELECT model_name, actual AS binary_lift, guess AS predicted,
       count(*) FILTER (o.binary_lift = actual AND o.predicted = guess) AS row_count
FROM forecast_outcomes o, (VALUES (false, false), (false, true), (true, false), (true, true)) cells(actual, guess)
WHERE o.predicted IS NOT NULL
GROUP BY model_name, actual, guess
