"""Queries that encode the offer catalogue as model features."""

from pyspark.sql import DataFrame, SparkSession

from promolift.operators import offers
from promolift.sources.tables import read_table


def encode_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's numeric terms, with an indicator column per channel and type in the model vocabulary."""
    return offers.encode_offers(
        read_table(spark, data_dir, "portfolio"), offers.MODEL_VOCABULARY
    )


def offer_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels and offer types in the catalogue, most frequent first."""
    return offers.term_frequencies(read_table(spark, data_dir, "portfolio"))


def encode_draft_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode draft offers with the existing catalogue's vocabulary, so that both have the same features."""
    return offers.term_flags(
        read_table(spark, data_dir, "draft_offers"),
        read_table(spark, data_dir, "portfolio"),
    )
