"""PCA whitening: rotate and scale embeddings so that their components are uncorrelated and have unit variance.

The centred rows are indexed and grouped into the blocks of an MLlib ``BlockMatrix``. Its transpose times itself
is the scatter matrix, whose eigenvectors are computed on the driver. A second block matrix multiplication
projects the rows. Block indices are also collected to the driver, but rows never are.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    size,
    struct,
    transform,
    unwrap_udt,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from promolift.llm.vectors import (
    covariance,
    is_valid_vector,
    mean_vector,
    with_row_index,
    principal_axes,
    infer_dimensions,
)
from promolift.session import get_parallelism
from promolift.sources.scratch import materialize, new_scratch_location

MAX_BLOCK_VALUES = 1 << 20

# Components below this fraction of the largest variance are dropped, since scaling them would amplify rounding error.
_MIN_VARIANCE = 1e-10
_DENSE_TYPE = 1
# Keep row groups small, since Parquet readers hold a whole row group in memory.
_BLOCK_WRITE_OPTIONS = {"parquet.block.row.count.limit": "4"}


class WhiteningModel(NamedTuple):
    """A whitening transform fitted on ``count`` vectors. The columns of ``axes`` are unit axes, by descending variance."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)


def whiten(
    embeddings: DataFrame,
    n_components: int | None = None,
    max_block_values: int = MAX_BLOCK_VALUES,
) -> tuple[DataFrame, WhiteningModel]:
    """Fit a whitening model on all vectors in ``embedding``, and add their top components as the array ``whitened``.

    Rows are dropped if their vector is null, empty, not of the most common length, or has a null or non-finite
    element. Duplicate rows are all used in the fit and preserved in the output. Zero-variance components are
    dropped, so n vectors yield at most n - 1 components, and identical vectors yield empty arrays. Components with
    equal variance get arbitrary orthogonal axes, the same for all rows. An existing ``whitened`` column is
    replaced, other columns are preserved whatever their contents, and empty input produces empty output.
    """
    blocks = _CentredBlocks.of(
        embeddings, infer_dimensions(embeddings, col("embedding")), max_block_values
    )
    if not blocks.count:
        return blocks.unprojected(), WhiteningModel(
            0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    cov_matrix = blocks.scatter() / blocks.count
    variances, axes = principal_axes(cov_matrix)
    noise_floor = _MIN_VARIANCE * max(
        variances[0], np.finfo(float).eps * (blocks.mean @ blocks.mean)
    )
    selected = np.flatnonzero(variances > noise_floor)[:n_components]
    model = WhiteningModel(
        blocks.count,
        blocks.mean,
        axes[:, selected],
        variances[selected],
        float(np.trace(cov_matrix)),
    )
    return blocks.projected(model), model


def apply_whitening(
    embeddings: DataFrame,
    model: WhiteningModel,
    max_block_values: int = MAX_BLOCK_VALUES,
) -> DataFrame:
    """Apply a fitted model to new rows, such as queries. Invalid rows and other columns are handled as in ``whiten``."""
    return _CentredBlocks.of(
        embeddings, len(model.mean), max_block_values, model.mean
    ).projected(model)


def identity_error(whitened: DataFrame) -> float:
    """Return the max absolute difference between the covariance of ``whitened`` and the identity, or 0 without components."""
    cov_matrix = covariance(whitened, col("whitened"))
    return float(np.abs(cov_matrix - np.eye(len(cov_matrix))).max(initial=0))


@dataclass(frozen=True)
class _CentredBlocks:
    """A materialized table with one row per ``block``: its original ``rows`` and their centred vectors as a ``matrix``."""

    table: DataFrame
    count: int
    height: int
    mean: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        dimensions: int,
        max_values: int,
        mean: np.ndarray | None = None,
    ) -> "_CentredBlocks":
        spark = df.sparkSession
        valid_df = df.filter(is_valid_vector(col("embedding"), dimensions))
        indexed_df, count = with_row_index(
            valid_df.select(struct("*").alias("row")), "numbered_embeddings"
        )
        mean = mean_vector(indexed_df, col("row.embedding")) if mean is None else mean
        rows_per_block = max(
            1,
            min(
                math.ceil(count / get_parallelism(spark)),
                max_values // max(1, dimensions),
            ),
        )

        def subtract_mean(row: Column) -> Column:
            return zip_with(
                row.embedding,
                lit(mean).cast("array<double>"),
                lambda value, centre: value - centre,
            )

        fields = {
            "type": lit(_DENSE_TYPE),
            "numRows": size("rows"),
            "numCols": lit(dimensions),
            "values": flatten(transform("rows", subtract_mean)),
            "isTransposed": lit(True),
        }
        udt_schema = MatrixUDT.sqlType()
        matrix = struct(
            *(fields.get(name, lit(None)) for name in udt_schema.names)
        ).cast(udt_schema.simpleString())
        blocks = indexed_df.groupBy(
            expr(f"position div {rows_per_block} AS block")
        ).agg(collect_list("row").alias("rows"))
        # Structs written with the MatrixUDT schema are read back as MLlib matrices, avoiding a round trip through Python.
        location = new_scratch_location(spark, "centred_blocks")
        blocks.withColumn("matrix", matrix).write.options(
            **_BLOCK_WRITE_OPTIONS
        ).parquet(location)
        schema = StructType([*blocks.schema, StructField("matrix", MatrixUDT())])
        return cls(
            spark.read.schema(schema).parquet(location), count, rows_per_block, mean
        )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix. The inner dimension is split, or MLlib would shuffle all blocks to a single task."""
        centred = self._matrix(lanes=1)
        product = centred.transpose().multiply(centred, self._tasks())
        return (
            BlockMatrix(product, len(self.mean), len(self.mean))
            .toLocalMatrix()
            .toArray()
        )

    def projected(self, model: WhiteningModel) -> DataFrame:
        """Return the rows with ``whitened`` added. The product is transposed so each row's components are contiguous.

        MLlib would split a result that is one block wide into only sqrt(tasks) partitions. To keep full parallelism, the
        blocks are spread over that many block columns (``lanes``) and multiplied by a block-diagonal whitening matrix.
        """
        n_components = len(model.variances)
        dimensions = len(self.mean)
        if not (n_components and self.count):
            return self.unprojected()
        lanes = math.ceil(math.sqrt(self._tasks()))
        scaled_axes = DenseMatrix(
            n_components, dimensions, (model.axes / np.sqrt(model.variances)).ravel()
        )
        diagonal = self.table.sparkSession.createDataFrame(
            [((lane, lane), scaled_axes) for lane in range(lanes)]
        )
        projection = _to_block_matrix(
            diagonal.coalesce(1),
            (n_components, dimensions),
            (lanes * n_components, lanes * dimensions),
        )
        product = callMLlibFunc(
            "getMatrixBlocks", projection.multiply(self._matrix(lanes).transpose())
        )
        block_values = product.select(
            col("_1._2").alias("block"), unwrap_udt(col("_2"))["values"].alias("values")
        )

        def attach_components(row: Column, index: Column) -> Column:
            return row.withField(
                "whitened", F.slice("values", index * n_components + 1, n_components)
            )

        whitened_df = self.table.join(block_values, "block").select(
            inline(transform("rows", attach_components))
        )
        return materialize(whitened_df, "whitened_embeddings")

    def unprojected(self) -> DataFrame:
        return self.table.select(inline("rows")).withColumn(
            "whitened", array().cast("array<double>")
        )

    def _tasks(self) -> int:
        return self.table.select("block").rdd.getNumPartitions()

    def _matrix(self, lanes: int) -> JavaObject:
        blocks = self.table.select(struct("block", col("block") % lanes), "matrix")
        return _to_block_matrix(
            blocks, (self.height, len(self.mean)), (self.count, lanes * len(self.mean))
        )


def _to_block_matrix(
    blocks: DataFrame, block_shape: tuple[int, int], shape: tuple[int, int]
) -> JavaObject:
    """Create a JVM ``BlockMatrix``. The Python wrapper would pickle every entry, and cannot split a product's inner dimension."""
    return callMLlibFunc("createBlockMatrix", blocks, *block_shape, *shape)
