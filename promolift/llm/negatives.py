"""Mine hard negatives: rows with a different label that score almost as high as an anchor's positives.

The search is exact and uses a distributed GNAT index. The root node partitions rows into regions by
nearest split point, and each query is routed only to the regions that the root's range table cannot
prune. Each task builds the subtree for one bounded shard of a region and searches it with a bounded
batch of queries. Positives use the same search, with regions partitioned by label.

Pruning effectiveness depends on the data. Without cluster structure, every vector is scored for every query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from promolift.llm import gnat
from promolift.llm.vectors import (
    vectors_to_matrix,
    matrix_to_vectors,
    is_valid_vector,
    infer_dimensions,
)
from promolift.operators.skew import broadcast_if_small
from promolift.session import get_parallelism
from promolift.sources.scratch import materialize


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the negative score window in percent of the positive's score.

    The other settings only affect performance. A task holds about ``values_per_task`` vector elements
    for rows, and the same number for queries.
    """

    positives: int = 5
    negatives: int = 5
    window_percent: tuple[float, float] = (80, 100)
    arity: int = 16
    leaf_rows: int = 512
    values_per_task: int = 1 << 22

    def __post_init__(self):
        if (
            min(
                self.positives,
                self.negatives,
                self.arity - 1,
                self.leaf_rows,
                self.values_per_task,
            )
            < 1
        ):
            raise ValueError(
                "Expected positive counts and sizes, and at least two split points per node"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Build training triplets from rows with vec_id, embedding and label, scored by inner product with the anchor.

    An anchor's positives are the top-scoring other rows with the same label. For each positive, the
    negatives are the top-scoring rows with a different label whose score is within the window, bounds
    inclusive. The result has anchor_id, positive_id, rank (1-based), negative_id, positive_score and
    negative_score. Scores are doubles, exact for integers up to 2 ** 53. Ties are broken by ascending
    id, nulls last.

    Rows are excluded if their label is null, or their vector is null, empty, of the wrong dimension, or
    contains a null or non-finite element. Duplicate rows, and rows with null or duplicate ids, count as
    separate rows. Anchors without positives and empty score windows produce no output; by default that
    includes every positive that scores below 0. Other columns are ignored, and empty input returns no rows.
    """
    labelled = embeddings.filter(col("label").isNotNull())
    dimensions = infer_dimensions(labelled, col("embedding"))
    valid_rows = labelled.filter(is_valid_vector(col("embedding"), dimensions)).select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").alias("vector"),
        xxhash64("label").alias("label"),
        is_anchor.alias("is_anchor"),
    )
    rows = materialize(
        valid_rows.withColumn("row", monotonically_increasing_id()), "labelled_vectors"
    )
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    n_rows, radius = rows.agg(count("*"), sqrt(F.max(squared_norm))).first()
    if not n_rows:
        id_fields = "anchor_id long, positive_id long, rank int, negative_id long"
        return embeddings.sparkSession.createDataFrame(
            [], f"{id_fields}, positive_score double, negative_score double"
        )

    rows_per_task = max(1, config.values_per_task // dimensions)
    range_queries = _build_range_queries(rows, n_rows, rows_per_task, config)
    rows_with_region, root = _build_root_index(rows, radius, config.arity)
    routed_queries = materialize(
        range_queries.withColumn("region", _candidate_regions(root, radius)),
        "routed_windows",
    )
    queries = routed_queries.withColumn("region", explode("region"))
    return _search_top_k(
        rows_with_region, queries, config.negatives, False, rows_per_task, config
    ).select(
        "query.anchor_id",
        "query.positive_id",
        "rank",
        col("id").alias("negative_id"),
        "query.positive_score",
        col("score").alias("negative_score"),
    )


def _build_range_queries(
    rows: DataFrame, n_rows: int, rows_per_task: int, config: MiningConfig
) -> DataFrame:
    """Find each anchor's positives and build one score range query per (anchor, positive) pair."""
    n_regions = 4 * max(
        get_parallelism(rows.sparkSession), math.ceil(n_rows / rows_per_task)
    )
    rows_by_label = rows.withColumn("region", pmod("label", lit(n_regions)))
    anchors = rows_by_label.filter("is_anchor").withColumnsRenamed(
        {"row": "query", "id": "anchor_id"}
    )
    anchors = anchors.withColumn("anchor", col("query"))
    unbounded_queries = anchors.withColumns(
        {"low": lit(-math.inf), "high": lit(math.inf)}
    )
    top_matches = _search_top_k(
        rows_by_label, unbounded_queries, config.positives, True, rows_per_task, config
    )
    positives = top_matches.toDF(
        "query", "positive_id", "positive_score", "positive_rank"
    )
    low, high = (
        col("positive_score") * percent / 100 for percent in config.window_percent
    )
    query_key = struct("anchor_id", *positives.columns).alias("query")
    range_queries = positives.join(anchors, "query").withColumns(
        {"low": low, "high": high}
    )
    return range_queries.filter("low <= high").select(
        query_key, "anchor", "vector", "label", "low", "high"
    )


def _build_root_index(
    rows: DataFrame, radius: float, arity: int
) -> tuple[DataFrame, gnat.RangeTable]:
    """Return the rows with their ``region``, and a range table over all rows. Only the split points are sampled."""
    sample = (
        rows.select("vector")
        .orderBy(xxhash64("id", "vector"))
        .limit(gnat.CANDIDATES_PER_SPLIT_POINT * arity)
    )
    split_points = gnat.farthest_first_traversal(
        gnat.lift_to_sphere(vectors_to_matrix(sample.toArrow()["vector"]), radius),
        arity,
    )

    @arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            gnat.pairwise_distances(
                gnat.lift_to_sphere(vectors_to_matrix(vectors), radius), split_points
            )
        )

    with_distances = rows.withColumn("spans", compute_distances("vector"))
    rows_with_region = materialize(
        with_distances.withColumn(
            "region", array_position("spans", array_min("spans")) - 1
        ),
        "regions",
    )
    distances = rows_with_region.select(
        "region", posexplode("spans").alias("point", "span")
    )
    min_distances, max_distances = (
        np.full((len(split_points),) * 2, fill_value)
        for fill_value in (np.inf, -np.inf)
    )
    for point, region, *bounds in (
        distances.groupBy("point", "region").agg(F.min("span"), F.max("span")).collect()
    ):
        min_distances[point, region], max_distances[point, region] = bounds
    return rows_with_region, gnat.RangeTable(split_points, min_distances, max_distances)


def _candidate_regions(root: gnat.RangeTable, radius: float) -> Column:
    @arrow_udf("array<long>")
    def route_queries(vectors: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
        queries = vectors_to_matrix(vectors)
        inner_radius, outer_radius = gnat.distance_bounds(
            queries, low.to_numpy(), high.to_numpy(), radius
        )
        lower_bounds, upper_bounds = root.reach(queries)
        is_candidate = (lower_bounds <= outer_radius[:, None]) & (
            upper_bounds >= inner_radius[:, None]
        )
        return pa.ListArray.from_arrays(
            np.append(0, is_candidate.sum(axis=1).cumsum()),
            np.nonzero(is_candidate)[1].copy(),
        )

    return route_queries("vector", "low", "high")


def _search_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    same_label: bool,
    rows_per_task: int,
    config: MiningConfig,
) -> DataFrame:
    """Return the id, score and rank of each query's top ``k`` rows across all regions it is routed to.

    To handle skew, a large region's rows are split into shards (``piece``) and its queries into batches
    (``lane``), and every shard is paired with every batch. Queries with the same ``anchor`` go to the
    same batch, where they are scored together.
    """

    def search_shard(group: pa.Table) -> pa.Table:
        shard = group.filter(group["row"].is_valid()).sort_by("id")
        query_batch = group.filter(group["row"].is_null())
        query_idx = np.zeros(0, int)
        row_idx = np.zeros(0, int)
        scores = np.zeros(0)
        if len(shard) and len(query_batch):
            tree = gnat.Gnat(
                vectors_to_matrix(shard["vector"]), config.arity, config.leaf_rows
            )
            range_queries = (
                vectors_to_matrix(query_batch["vector"]),
                query_batch["low"].to_numpy(),
                query_batch["high"].to_numpy(),
            )
            query_idx, row_idx, scores = gnat.ScoreRangeSearch(
                tree,
                *range_queries,
                k,
                _make_eligibility_filter(shard, query_batch, same_label),
            ).run()
        return pa.table(
            {
                "query": query_batch["query"].take(query_idx),
                "id": shard["id"].take(row_idx),
                "score": scores,
            }
        )

    def assign_buckets(key_col: str, count_col: str) -> Column:
        """Hash rows with a non-null key to one bucket, and replicate the other side's rows to every bucket."""
        all_buckets = sequence(lit(0), col(count_col) - 1)
        hash_bucket = array(pmod(xxhash64(key_col), col(count_col)))
        return explode(when(isnull(key_col), all_buckets).otherwise(hash_bucket))

    rows_and_queries = rows.select(
        "region", "vector", "label", "row", "id"
    ).unionByName(
        queries.select("region", "vector", "label", "query", "anchor", "low", "high"),
        allowMissingColumns=True,
    )
    bucket_counts = rows_and_queries.groupBy("region").agg(
        ceil(count("row") / rows_per_task).alias("pieces"),
        ceil(count("query") / rows_per_task).alias("lanes"),
    )
    grouped = (
        rows_and_queries.join(
            broadcast_if_small(
                materialize(bucket_counts.filter("pieces * lanes > 0"), "region_sizes")
            ),
            "region",
        )
        .withColumn("piece", assign_buckets("row", "pieces"))
        .withColumn("lane", assign_buckets("anchor", "lanes"))
        .groupBy("region", "piece", "lane")
    )
    result_schema = (
        StructType()
        .add("query", queries.schema["query"].dataType)
        .add("id", "long")
        .add("score", "double")
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), asc_nulls_last("id"))
    )
    return (
        grouped.applyInArrow(search_shard, result_schema)
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )


def _make_eligibility_filter(
    shard: pa.Table, query_batch: pa.Table, same_label: bool
) -> gnat.EligibilityFn:
    """Build the label predicate. Queries for positives are keyed by their anchor's row, which is used to exclude self-matches."""
    row_labels = shard["label"].to_numpy()
    query_labels = query_batch["label"].to_numpy()
    if not same_label:
        return lambda query_idx, row_idx: query_labels[query_idx] != row_labels[row_idx]
    row_ids = shard["row"].to_numpy()
    anchor_row_ids = query_batch["query"].to_numpy()
    return lambda query_idx, row_idx: (
        query_labels[query_idx] == row_labels[row_idx]
    ) & (anchor_row_ids[query_idx] != row_ids[row_idx])
