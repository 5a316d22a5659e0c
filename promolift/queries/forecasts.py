"""Backtests of forecasts logged by older models, and of new models on later weeks and other markets."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from promolift.models.learners import Learner, LogisticClassifier
from promolift.operators import forecasts, metrics
from promolift.plans import backtests
from promolift.queries.common import (
    AS_OF_DATE,
    FAST_BOOSTED_CLASSIFIER,
    load_campaign,
    load_campaign_without_profiles,
)
from promolift.schemas import FEED_SCHEMAS
from promolift.session import run_concurrently
from promolift.sources.replay import restore_files
from promolift.sources.scratch import new_scratch_location
from promolift.sources.tables import read_table

_MODEL_KEY = ["model_name"]


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged forecast to the capped lift that was later observed."""
    past_forecasts = read_table(spark, data_dir, "past_forecasts")
    return forecasts.join_forecasts_to_outcomes(
        past_forecasts, load_campaign_without_profiles(spark, data_dir).capped_impact
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each older model's accuracy and the majority-class baseline."""
    return metrics.accuracy(
        forecast_outcomes(spark, data_dir), "binary_lift", "predicted", _MODEL_KEY
    )


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each older model's predictions by actual and predicted class."""
    return metrics.confusion_matrix(
        forecast_outcomes(spark, data_dir), "binary_lift", "predicted", _MODEL_KEY
    )


def forecast_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each older model's exact area under the ROC curve."""
    return metrics.roc_auc(
        forecast_outcomes(spark, data_dir), "binary_lift", "probability", _MODEL_KEY
    )


def forecast_lift_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each older model's mean absolute error and R squared on lift."""
    return metrics.regression_errors(
        forecast_outcomes(spark, data_dir), "lift", "predicted_lift", _MODEL_KEY
    )


def rolling_backtest(
    spark: SparkSession, data_dir: str, cutoff_days: Sequence[int] = (7, 14, 21)
) -> DataFrame:
    """Score each run with a model and baseline built only from events before its cutoff (weekly by default)."""
    return backtests.rolling_backtest(load_campaign(spark, data_dir), cutoff_days)


def new_market_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build runs from another market's raw files and score them with the saved home-market model."""
    return _run_new_market_job(
        spark, data_dir, LogisticClassifier(), backtests.validate_in_market
    )


def adapt_to_new_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score another market's runs with the saved home-market boosted model, before and after further training on them."""
    return _run_new_market_job(
        spark, data_dir, FAST_BOOSTED_CLASSIFIER, backtests.adapt_to_market
    )


def _run_new_market_job(
    spark: SparkSession, data_dir: str, learner: Learner, job: Callable[..., DataFrame]
) -> DataFrame:
    home_campaign = load_campaign(spark, data_dir)
    model_location = new_scratch_location(spark, "model")
    files, _ = run_concurrently(
        spark,
        lambda: restore_files(
            read_table(spark, data_dir, "feed_lines"),
            new_scratch_location(spark, "delivery"),
        ),
        lambda: backtests.train_and_save_home_model(
            home_campaign, model_location, learner
        ),
    )
    sources = {feed: files.folders[feed] for feed in FEED_SCHEMAS}
    output = new_scratch_location(spark, "market")
    return job(
        sources,
        output,
        model_location,
        home_campaign.profiles,
        AS_OF_DATE,
        files.with_origin,
    )
