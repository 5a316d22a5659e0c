"""Bootstrap confidence intervals for each offer's mean lift, resampling by member.

Uses the Poisson bootstrap: each member gets a Poisson(1) weight per resample, which approximates
sampling with replacement for large samples. Weights are derived from a hash of the member id, so
partitions can be processed independently and the resamples are reproducible.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, try_divide, when, xxhash64

from promolift.functions.numeric import clamp, is_finite
from promolift.operators.training_table import SEED
from promolift.session import get_parallelism

RESAMPLES = 1_000

_DRAW_BITS = 16


def _poisson_lookup_table(bits: int) -> np.ndarray:
    """Build an inverse-CDF table that maps a uniform ``bits``-bit integer to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(bits)])
    return np.searchsorted(cdf, (np.arange(2**bits) + 0.5) / 2**bits).astype(np.uint8)


def _resampled_sums(member_stats: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Compute per-partition weighted sums of ``lift`` and ``runs`` for each offer and resample.

    Draws use multiply-shift hashing: the top bits of the member's hash times the resample's multiplier.
    """
    poisson_table = _poisson_lookup_table(_DRAW_BITS)
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=resamples, dtype=np.uint64) | 1
    )

    def compute_partial_sums(batches):
        sums = {}
        for batch in batches:
            for offer, offer_rows in batch.to_pandas().groupby("offer"):
                draws = np.outer(
                    offer_rows["hash"].to_numpy().view(np.uint64), multipliers
                ) >> (64 - _DRAW_BITS)
                sums[offer] = sums.get(offer, 0) + offer_rows[
                    ["lift", "runs"]
                ].to_numpy().T @ poisson_table[draws].astype(float)
        for offer, (lift, runs) in sums.items():
            columns = {
                "offer": [offer] * resamples,
                "resample": range(resamples),
                "lift": lift,
                "runs": runs,
            }
            yield pa.record_batch(columns)

    hashed = member_stats.select(
        "offer", "lift", "runs", xxhash64("person").alias("hash")
    )
    return hashed.mapInArrow(
        compute_partial_sums, "offer string, resample long, lift double, runs double"
    )


def bootstrap_lift_intervals(
    impact: DataFrame,
    resamples: int = RESAMPLES,
    confidence_level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return each offer's mean finite lift and its percentile interval (null with fewer than two persons)."""
    member_stats = (
        impact.where(is_finite(col("lift")))
        .repartition(get_parallelism(impact.sparkSession), "person")
        .groupBy("offer", "person")
        .agg(
            F.count("*").alias("runs"),
            F.sum("lift").alias("lift"),
            F.min("lift").alias("low"),
            F.max("lift").alias("high"),
        )
    )
    resample_means = (
        _resampled_sums(member_stats, resamples, seed)
        .groupBy("offer", "resample")
        .agg(try_divide(F.sum("lift"), F.sum("runs")).alias("mean"))
    )
    # At this point each offer has exactly one row per resample.
    tail_probability = (1 - confidence_level) / 2
    percentiles = resample_means.groupBy("offer").agg(
        percentile("mean", [tail_probability, 1 - tail_probability]).alias("limits")
    )
    observed = member_stats.groupBy("offer").agg(
        F.sum("runs").alias("runs"),
        F.count("*").alias("persons"),
        (F.sum("lift") / F.sum("runs")).alias("mean_lift"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )

    def ci_bound(index: int) -> Column:
        return when(
            col("persons") >= 2, clamp(col("limits")[index], col("low"), col("high"))
        )

    return observed.join(percentiles, "offer").select(
        "offer",
        "runs",
        "persons",
        "mean_lift",
        ci_bound(0).alias("ci_low"),
        ci_bound(1).alias("ci_high"),
    )
