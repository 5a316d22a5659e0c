"""Build, scale and split the labelled training table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, when

from promolift.functions.bits import uniform
from promolift.functions.numeric import exceeds
from promolift.operators.skew import broadcast_if_small, with_running_sums
from promolift.schemas import MEMBER_FEATURES, RUN_KEY
from promolift.session import get_parallelism

LIFT_THRESHOLD = 1.25
SEED = 80
FOLDS = 5


def is_success(threshold: float = LIFT_THRESHOLD) -> Column:
    """Return whether ``lift`` is strictly above the threshold. A null lift evaluates to false."""
    return exceeds(col("lift"), threshold)


def model_table(
    impact: DataFrame,
    members: DataFrame,
    offers: DataFrame,
    threshold: float = LIFT_THRESHOLD,
) -> DataFrame:
    """Return the features, lift and label of each run that matches a known member and offer.

    ``members`` holds cleaned profiles and ``offers`` holds encoded offers. The baseline is both a feature
    and the denominator of lift, so good predictive performance does not show that offers cause lift.
    """
    feature_cols = (*MEMBER_FEATURES, *offers.drop("id").columns)
    return (
        impact.join(members.withColumnRenamed("id", "person"), "person")
        .join(broadcast_if_small(offers.withColumnRenamed("id", "offer")), "offer")
        .select(
            *RUN_KEY,
            "offer",
            *feature_cols,
            "lift",
            is_success(threshold).alias("binary_lift"),
        )
    )


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert columns to z-scores using the population standard deviation.

    Constant columns become 0 and nulls are preserved. Computing the statistics scans ``df`` once.
    """
    value_exprs = (f"double(`{name}`)" for name in columns)
    stats = df.selectExpr(
        *(
            f"struct(avg({v}), stddev_pop({v}), min({v}) < max({v}))"
            for v in value_exprs
        )
    ).first()
    scaled = {
        name: (
            (col(name) - mean) / stddev
            if has_variance
            else when(col(name).isNotNull(), 0.0)
        )
        for name, (mean, stddev, has_variance) in zip(columns, stats)
    }
    return df.withColumns(scaled)


def with_holdout(
    df: DataFrame, test_share: float, seed: int = SEED, key: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Add ``is_test``, determined only by the seed and key. Use ``key=["person"]`` to keep each member in one split."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    return df.withColumn("is_test", uniform(seed, *key) < test_share)


def with_folds(
    df: DataFrame,
    strata: Column,
    num_folds: int = FOLDS,
    seed: int = SEED,
    key: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Add a stratified ``fold``, assigned round-robin in random order. Fold sizes within a stratum differ by at most one."""
    random_value = uniform(seed, lit("fold"), *key)
    num_buckets = 4 * get_parallelism(df.sparkSession)
    bucketed = df.withColumns(
        {
            "_stratum": strata,
            "_draw": random_value,
            "_bucket": floor(random_value * num_buckets),
        }
    )
    numbered = with_running_sums(
        bucketed, ["_stratum"], ["_bucket"], ["_draw", *key], {"turn": lit(1)}
    )
    return numbered.select(
        *df.columns, ((col("turn") - 1) % num_folds).cast("int").alias("fold")
    )
