-- uses: cap_impact_outliers
WITH latest AS (
    SELECT model_name, person, offer, nullif(probability, 'nan'::DOUBLE) AS probability,
           nullif(predicted_lift, 'nan'::DOUBLE) AS predicted_lift
    FROM past_forecasts
    WHERE model_name IS NOT NULL
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY model_name, person, offer)
)
SELECT model_name, person, run, offer, probability, predicted_lift, lift,
       (lift > 1.25 + 1e-9) IS TRUE AS binary_lift, probability > 0.5 AS predicted
FROM latest JOIN cap_impact_outliers USING (person, offer)
