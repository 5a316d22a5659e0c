"""Cap outlier values without dropping any rows.

Computing the caps scans the input, so pass a saved or materialized DataFrame.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from promolift.functions.numeric import clamp
from promolift.operators.quantiles import Quantiles, exact_quantiles

IQR_FACTOR = 1.5
UPPER_PERCENTILE = 0.98


class Fences(NamedTuple):
    low: float
    high: float

    @classmethod
    def around(cls, quartiles: Quantiles, factor: float = IQR_FACTOR) -> "Fences":
        """Return the Tukey fences ``Q1 - factor * IQR`` and ``Q3 + factor * IQR``."""
        q1, q3 = quartiles.at[0.25], quartiles.at[0.75]
        return cls(q1 - factor * (q3 - q1), q3 + factor * (q3 - q1))


def compute_iqr_fences(
    df: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR
) -> dict[str, Fences]:
    """Compute exact IQR fences for each column that has finite values."""
    quartiles_by_column = exact_quantiles(df, columns, (0.25, 0.75))
    return {
        name: Fences.around(quartiles, factor)
        for name, quartiles in quartiles_by_column.items()
        if quartiles.count
    }


def clip_to_fences(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Clip values, including infinities, to their column's fences. Columns missing from ``df`` are skipped."""
    return df.withColumns(
        {name: clamp(col(name), *fences[name]) for name in df.columns if name in fences}
    )


def cap_outliers(
    df: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR
) -> DataFrame:
    """Clip each column to its own IQR fences."""
    return clip_to_fences(df, compute_iqr_fences(df, columns, factor))


def cap_upper_tail(
    df: DataFrame, column: str, output: str, probability: float = UPPER_PERCENTILE
) -> DataFrame:
    """Add ``output``, a copy of ``column`` capped at its exact quantile for ``probability``."""
    cap = exact_quantiles(df, [column], [probability])[column].at[probability]
    value = col(column)
    return df.withColumn(
        output, value if cap is None else when(value > cap, cap).otherwise(value)
    )
