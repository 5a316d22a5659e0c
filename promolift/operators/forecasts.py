"""Backtesting of forecasts that were logged when offers were sent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from promolift.functions.numeric import nan_to_null
from promolift.operators.training_table import LIFT_THRESHOLD, is_success
from promolift.operators.updates import get_latest_records


def join_forecasts_to_outcomes(
    forecasts: DataFrame, impact: DataFrame, threshold: float = LIFT_THRESHOLD
) -> DataFrame:
    """Join each model's latest forecast for a person and offer to every run measured for that pair."""
    key_cols = ["model_name", "person", "offer"]
    probability = nan_to_null(col("probability"))
    return (
        get_latest_records(forecasts.dropna(subset=key_cols), key_cols, "forecast_id")
        .join(impact, ["person", "offer"])
        .select(
            "model_name",
            "person",
            "run",
            "offer",
            probability.alias("probability"),
            nan_to_null(col("predicted_lift")).alias("predicted_lift"),
            "lift",
            is_success(threshold).alias("binary_lift"),
            (probability > 0.5).alias("predicted"),
        )
    )
