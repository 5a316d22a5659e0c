"""Response and lift reports by offer, channel, demographic and segment."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    when,
)

from promolift.functions.numeric import TOLERANCE
from promolift.operators.events import offer_events
from promolift.operators.quantiles import group_medians
from promolift.operators.skew import broadcast_if_small
from promolift.operators.training_table import is_success
from promolift.schemas import BASELINE_COLUMN, RECEIVED

BAND_WIDTHS = MappingProxyType(
    {"gender": 1, "age": 10, "income": 20_000, "months_since_join": 12}
)


def _join_offer_terms(
    runs: DataFrame, portfolio: DataFrame, *columns: str
) -> DataFrame:
    return runs.join(
        broadcast_if_small(portfolio.select(col("id").alias("offer"), *columns)),
        "offer",
    )


def _aggregate_lift(runs: DataFrame, *group_cols: str) -> DataFrame:
    return (
        runs.filter("lift IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("runs"),
            count_distinct("person").alias("persons"),
            avg("lift").alias("mean_lift"),
            avg(is_success().cast("int")).alias("success_rate"),
        )
    )


def offer_scorecard(
    portfolio: DataFrame, transcript: DataFrame, runs: DataFrame, impact: DataFrame
) -> DataFrame:
    """Summarize reach, influenced revenue and lift for every catalogue offer, including those never sent."""
    receipts = offer_events(transcript).filter(col("event") == RECEIVED)
    reach = receipts.groupBy("offer").agg(count_distinct("person").alias("recipients"))
    revenue = runs.groupBy("offer").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("total_spend").cast("double").alias("revenue"),
    )
    return (
        portfolio.select(col("id").alias("offer"))
        .join(reach, "offer", "left")
        .join(revenue, "offer", "left")
        .join(_aggregate_lift(impact, "offer"), "offer", "left")
        .join(group_medians(impact, ["offer"], "lift"), "offer", "left")
        .fillna(0, ["recipients", "purchases", "revenue", "runs"])
        .withColumnRenamed("median", "median_lift")
        .select(
            "offer",
            "recipients",
            "purchases",
            "revenue",
            "runs",
            "mean_lift",
            "median_lift",
            "success_rate",
        )
    )


def type_channel_lift(impact: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Aggregate lift as a cube over offer type and channel: by both, by each alone, and overall.

    A run is counted once in each group it belongs to, regardless of how many channels its offer has.
    """
    subtotal_marker = array(lit(None).cast("string"))

    def explode_with_subtotal(values):
        return explode(array_union(coalesce(values, subtotal_marker), subtotal_marker))

    has_type = col("offer_type").isNotNull()
    has_channel = col("channel").isNotNull()
    grain = (
        when(has_type & has_channel, "type_channel")
        .when(has_type, "type")
        .when(has_channel, "channel")
    )
    offer_groups = (
        portfolio.withColumn("offer_type", explode_with_subtotal(array("offer_type")))
        .withColumn("channel", explode_with_subtotal(col("channels")))
        .withColumn("grain", grain.otherwise("all"))
    )
    return _aggregate_lift(
        _join_offer_terms(impact, offer_groups, "grain", "offer_type", "channel"),
        "grain",
        "offer_type",
        "channel",
    )


def demographic_lift(
    impact: DataFrame,
    features: DataFrame,
    portfolio: DataFrame,
    band_widths: Mapping[str, int] = BAND_WIDTHS,
) -> DataFrame:
    """Aggregate lift by offer type and band of each profile feature. Missing values form a null band."""
    bands = (
        expr(
            f"struct('{name}' AS attribute, try_multiply(floor(`{name}` / {width}), {width}) AS band)"
        )
        for name, width in band_widths.items()
    )
    banded = (
        _join_offer_terms(
            impact, portfolio.filter("offer_type IS NOT NULL"), "offer_type"
        )
        .join(features.withColumnRenamed("id", "person"), "person")
        .select("person", "offer_type", "lift", inline(array(*bands)))
    )
    return _aggregate_lift(banded, "attribute", "band", "offer_type")


def segment_response(
    model_table: DataFrame, segments: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Compute the success rate and mean lift per member segment and offer type."""
    return (
        _join_offer_terms(
            model_table, portfolio.filter("offer_type IS NOT NULL"), "offer_type"
        )
        .join(segments.withColumnRenamed("id", "person"), "person")
        .groupBy("segment", "offer_type")
        .agg(
            count("*").alias("runs"),
            count_distinct("person").alias("persons"),
            count_if("binary_lift").alias("successes"),
            (count_if("binary_lift") / count("*")).alias("success_rate"),
            avg("lift").alias("mean_lift"),
        )
    )


def offer_averse_members(impact: DataFrame, min_offers: int = 2) -> DataFrame:
    """Return members who spent below their positive baseline in every run, across at least ``min_offers`` offers."""
    return (
        impact.filter(col(BASELINE_COLUMN) > 0)
        .groupBy("person")
        .agg(
            count_distinct("offer").alias("offers"),
            count("*").alias("runs"),
            F.max("lift").alias("max_lift"),
            F.max(BASELINE_COLUMN).alias(BASELINE_COLUMN),
        )
        .filter((col("offers") >= min_offers) & (col("max_lift") < 1 - TOLERANCE))
    )
