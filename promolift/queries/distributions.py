"""Distribution summaries and outlier capping for spend and lift."""

from pyspark.sql import DataFrame, SparkSession

from promolift.operators import distributions
from promolift.operators.lift import offer_impact
from promolift.operators.outliers import cap_upper_tail
from promolift.queries.common import (
    read_transcript_and_portfolio,
    load_campaign_without_profiles,
)
from promolift.schemas import MEASURE_COLUMNS


def cap_impact_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact table with both spend rates and lift each clipped to its own IQR fences."""
    return load_campaign_without_profiles(spark, data_dir).capped_impact


def cap_lift_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's lift, both uncapped and capped at the exact 98th percentile."""
    lift_df = load_campaign_without_profiles(spark, data_dir).impact.select(
        "person", "run", "offer", "lift"
    )
    return cap_upper_tail(lift_df, "lift", "capped_lift")


def impact_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles, whiskers and outlier counts of spend and lift, before and after capping."""
    return distributions.box_summary(
        load_campaign_without_profiles(spark, data_dir).impact, MEASURE_COLUMNS
    )


def impact_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width density histograms of capped spend and lift."""
    return distributions.histograms(
        load_campaign_without_profiles(spark, data_dir).capped_impact, MEASURE_COLUMNS
    )


def impact_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gaussian kernel density estimates of capped spend and lift, at 100 points each."""
    return distributions.density_curves(
        load_campaign_without_profiles(spark, data_dir).capped_impact, MEASURE_COLUMNS
    )


def approx_impact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and fences of spend and lift, without materializing the impact table."""
    return distributions.estimated_fences(
        offer_impact(*read_transcript_and_portfolio(spark, data_dir)), MEASURE_COLUMNS
    )
