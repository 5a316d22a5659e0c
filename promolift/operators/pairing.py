"""Cross join a large DataFrame with a list of options, such as members with candidate offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from promolift.session import get_parallelism

MAX_PACKED_OPTIONS = 10_000


def cross_join_options(
    df: DataFrame, options: DataFrame, max_packed: int = MAX_PACKED_OPTIONS
) -> DataFrame:
    """Cross join ``df`` with ``options``. Intended for options whose size does not grow with ``df``.

    The options are counted first. Up to ``max_packed`` are collected through the driver as one array,
    so ``df`` is expanded without a shuffle. Larger inputs bypass the driver: ``df`` is hashed into
    buckets, and the options are replicated to each bucket for a sort-merge join.
    """
    if options.count() <= max_packed:
        options_array = options.agg(collect_list(struct(*options.columns))).scalar()
        return df.withColumn("_options", options_array).select(
            *df.columns, inline("_options")
        )
    num_buckets = 4 * get_parallelism(df.sparkSession)
    bucketed = df.withColumn("_lane", pmod(F.hash(*df.columns), lit(num_buckets)))
    replicated_options = options.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return bucketed.join(replicated_options.hint("merge"), "_lane").drop("_lane")
