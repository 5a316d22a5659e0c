"""Data loaders and fixed settings shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolift.models.learners import BoostedClassifier
from promolift.plans.campaign import Campaign
from promolift.sources.inputs import Inputs
from promolift.sources.tables import read_table

# Membership tenure is measured as of this date, so that results do not depend on when a query is run.
AS_OF_DATE = date(2024, 1, 31)

# For queries that need a good boosted model but not the full 1,000 trees.
FAST_BOOSTED_CLASSIFIER = BoostedClassifier(rounds=60)


def read_transcript_and_portfolio(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "transcript"), read_table(
        spark, data_dir, "portfolio"
    )


def load_campaign(spark: SparkSession, data_dir: str) -> Campaign:
    return Campaign.read(spark, Inputs.in_folder(spark, data_dir), AS_OF_DATE)


def load_campaign_without_profiles(spark: SparkSession, data_dir: str) -> Campaign:
    """Load the campaign without profiles, for queries that only need spend and lift."""
    return Campaign(*read_transcript_and_portfolio(spark, data_dir))
