"""Revenue and lift reports by offer and by member group."""

from pyspark.sql import DataFrame, SparkSession

from promolift.models.segments import segment_members
from promolift.operators import response, revenue
from promolift.operators.attribution import attribute_purchase_hours
from promolift.operators.bootstrap import bootstrap_lift_intervals
from promolift.operators.lift import offer_impact
from promolift.operators.profiles import profile_features
from promolift.queries.common import (
    AS_OF_DATE,
    read_transcript_and_portfolio,
    load_campaign,
    load_campaign_without_profiles,
)
from promolift.session import run_concurrently


def offer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all catalogue offers by recipients, influenced revenue and capped lift."""
    campaign = load_campaign_without_profiles(spark, data_dir)
    return response.offer_scorecard(
        campaign.portfolio, campaign.transcript, campaign.runs, campaign.capped_impact
    )


def type_channel_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate capped lift by offer type, by channel and by both."""
    campaign = load_campaign_without_profiles(spark, data_dir)
    return response.type_channel_lift(campaign.capped_impact, campaign.portfolio)


def demographic_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each offer type's capped lift by gender and by age, income and tenure bucket."""
    campaign = load_campaign(spark, data_dir)
    features = profile_features(campaign.profiles, AS_OF_DATE)
    return response.demographic_lift(
        campaign.capped_impact, features, campaign.portfolio
    )


def segment_offer_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the response to each offer type by demographic segment."""
    campaign = load_campaign(spark, data_dir)
    segments, _ = run_concurrently(
        spark, lambda: segment_members(campaign.members), lambda: campaign.capped_impact
    )
    return response.segment_response(
        campaign.labelled_runs, segments, campaign.portfolio
    )


def daily_influenced_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily revenue by attributed offer, including purchases not influenced by any offer."""
    return revenue.daily_revenue(
        attribute_purchase_hours(*read_transcript_and_portfolio(spark, data_dir))
    )


def contested_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which offers win and lose attribution when several overlap the same purchase."""
    return revenue.contested_revenue(
        attribute_purchase_hours(*read_transcript_and_portfolio(spark, data_dir))
    )


def offer_averse_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members who always spend less under offers and are candidates for exclusion from targeting."""
    return response.offer_averse_members(
        offer_impact(*read_transcript_and_portfolio(spark, data_dir))
    )


def lift_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's mean capped lift with a 95% confidence interval from 1,000 bootstrap resamples of members."""
    return bootstrap_lift_intervals(
        load_campaign_without_profiles(spark, data_dir).capped_impact
    )
