"""Helpers that build small embedding DataFrames for tests."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.corpus import make_corpus_df, with_conflicting_columns

_CONFLICTING_COLUMNS = "id vector key copies region query low high rows matrix values task shift links spans is_anchor".split()


def generate_clustered_vectors(
    seed: int, count: int, dimensions: int, clusters: int, noise: float
) -> np.ndarray:
    """Generate vectors around random centroids, with values exactly representable as float32."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(clusters, dimensions))[
        rng.integers(0, clusters, count)
    ]
    return (
        (centroids + noise * rng.normal(size=centroids.shape))
        .astype(np.float32)
        .astype(float)
    )


def make_embedding_rows(vectors: np.ndarray, n_labels: int = 3) -> list[tuple]:
    """Build (id, vector, label) rows with shuffled, non-consecutive IDs."""
    ids = 3 * np.random.default_rng(0).permutation(len(vectors)) - 30
    return [
        (int(vec_id), vector.tolist(), i % n_labels)
        for i, (vec_id, vector) in enumerate(zip(ids, vectors))
    ]


def make_invalid_rows(dimensions: int) -> list[tuple]:
    padding = [1.0] * (dimensions - 1)
    vectors = [
        None,
        None,
        [],
        padding,
        [1.0] * 5_000,
        *(
            [invalid_value, *padding]
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    return [(1_000_000 + i, vector, 0) for i, vector in enumerate(vectors)]


def make_embedding_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build an embeddings DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = with_conflicting_columns(make_corpus_df(spark, rows, "embeddings"))
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("untouched")))
