"""Group near-duplicate embeddings by cosine similarity. The search is exact, so no pair is missed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from promolift.llm.components import connected_components
from promolift.llm.grid_order import GridJoinConfig, link_vectors
from promolift.llm.vectors import is_valid_vector, infer_dimensions
from promolift.operators.skew import salted_lookup_join
from promolift.sources.scratch import materialize


def near_duplicate_vectors(
    embeddings: DataFrame, settings: GridJoinConfig = GridJoinConfig()
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each input row (vec_id, embedding).

    Two rows are linked if their double-precision cosine similarity is at least the threshold.
    ``n_links`` counts a row's direct neighbours, including exact duplicates. ``component_id`` is the
    minimum id in the row's connected component, and ``kept`` is true if that is the row's own id.

    A vector has no links if it is null, empty or all zeros, has an unexpected dimension, or contains
    a null or non-finite value. Duplicate rows are linked to each other and are kept or dropped
    together. A component with only null ids has a null component_id and is kept. Other columns are
    ignored. Empty input returns no rows.
    """
    vector = col("embedding")
    dimensions = infer_dimensions(embeddings, vector)
    can_link = is_valid_vector(vector, dimensions) & (
        (array_min(vector) != 0) | (array_max(vector) != 0)
    )
    # Exact duplicates are aggregated before the first shuffle, so they add no downstream cost.
    by_vector = embeddings.filter(can_link).groupBy(vector.alias("vector"))
    distinct_df = by_vector.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct_df = materialize(
        distinct_df.withColumn("key", _vector_hash(col("vector"))), "distinct_vectors"
    )

    keyed_df = embeddings.select(
        "vec_id", when(can_link, _vector_hash(vector)).alias("key")
    )
    if distinct_df.isEmpty():
        keyed_df = keyed_df.withColumns(
            {"n_links": lit(None).cast("long"), "component_id": col("vec_id")}
        )
    else:
        linked_df = _linked_vectors(distinct_df, dimensions, settings)
        keyed_df = salted_lookup_join(
            keyed_df,
            linked_df,
            "key",
            spread_by="vec_id",
            counts=linked_df.withColumnRenamed("copies", "count"),
        )
    component_id = when(isnull("n_links"), col("vec_id")).otherwise(col("component_id"))
    is_kept = component_id.eqNullSafe(col("vec_id")).alias("kept")
    return keyed_df.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        is_kept,
    )


def _vector_hash(vector: Column) -> Column:
    """Return a 128-bit hash of the vector for use as a join key."""
    return array(xxhash64(vector), xxhash64(lit("again"), vector))


def _linked_vectors(
    distinct_df: DataFrame, dimensions: int, settings: GridJoinConfig
) -> DataFrame:
    """Return key, copies, n_links and component_id for each distinct vector with a neighbour or an exact duplicate."""
    sorted_df, links_df = link_vectors(distinct_df, dimensions, settings)
    links_df = materialize(links_df, "vector_links")
    components_df = connected_components(
        links_df.selectExpr("position AS a", "root AS b")
    ).toDF("position", "component")
    totals_df = (
        links_df.groupBy("position")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "position")
    )
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    link_counts_df = sorted_df.join(totals_df, "position", "left").select(
        "key", "copies", "first_id", "component", n_links
    )
    linked_df = materialize(link_counts_df.filter("n_links > 0"), "linked_vectors")
    by_component = linked_df.dropna(subset="component").groupBy("component")
    min_ids_df = by_component.agg(
        F.min("first_id").alias("lowest_id"), count("*").alias("count")
    )
    joined_df = salted_lookup_join(
        linked_df,
        min_ids_df.drop("count"),
        "component",
        spread_by="key",
        counts=min_ids_df,
    )
    component_id = coalesce("lowest_id", "first_id").alias("component_id")
    return materialize(
        joined_df.select("key", "copies", "n_links", component_id), "vector_groups"
    )
