"""Compute exact quantiles of columns too large for a single task.

Spark's ``percentile`` collects every distinct value in one task. Here a quantile sketch first
brackets each target rank between two bounds. A second scan then counts the values below the
bracket and sorts only those inside it. Oversized brackets are first narrowed the same way.
The input data is never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from promolift.operators.skew import with_running_sums, compute_sketches, with_slice
from promolift.sources.scratch import materialize

SKETCH_ACCURACY = 10_000
MAX_SORTED_VALUES = 200_000

# Fraction of values a bracket covers on each side of the target rank: ten times the sketch's error bound.
_BRACKET_MARGIN = 10 / SKETCH_ACCURACY
# With fewer values the margin is under five rows, too small to guarantee it contains both adjacent ranks.
_MIN_SKETCH_VALUES = round(5 / _BRACKET_MARGIN)


@dataclass(frozen=True)
class Quantiles:
    """The number of finite values in a column, and their quantiles by probability (None if empty)."""

    count: int
    at: dict[float, float | None]


@dataclass
class _Bracket:
    """Lower and upper bounds on the two adjacent sorted values used to interpolate a quantile."""

    column: str
    probability: float
    position: float
    most_inside: int
    low: float = -math.inf
    high: float = math.inf

    def inside(self) -> str:
        value_sql = _finite_or_null_sql(self.column)
        return f"IF({value_sql} > double('{self.low}') AND {value_sql} < double('{self.high}'), {value_sql}, NULL)"

    def passed(self) -> str:
        return f"count_if({_finite_or_null_sql(self.column)} <= double('{self.low}'))"

    def narrow(self, relative_rank: float, approx_bounds: Sequence[float]) -> None:
        if self.most_inside < _MIN_SKETCH_VALUES:
            return
        if relative_rank > _BRACKET_MARGIN:
            self.low = approx_bounds[0]
        if relative_rank < 1 - _BRACKET_MARGIN:
            self.high = approx_bounds[1]
        self.most_inside = math.ceil(3 * _BRACKET_MARGIN * self.most_inside)

    def neighbours(self) -> str:
        """Build SQL for the values at the floor and ceiling of ``position``. Each is inside the bracket or equals a bound."""
        low_sql, high_sql = (
            f"array(double('{bound}'))" for bound in (self.low, self.high)
        )
        sorted_values_sql = (
            f"{low_sql} || sort_array(collect_list({self.inside()})) || {high_sql}"
        )
        index_exprs = (
            f"int(least(greatest({rank + 1} - {self.passed()}, 0), count({self.inside()}) + 1))"
            for rank in (math.floor(self.position), math.ceil(self.position))
        )
        return "array({})".format(
            ", ".join(
                f"get({sorted_values_sql}, {index_sql})" for index_sql in index_exprs
            )
        )


def _finite_or_null_sql(column: str) -> str:
    return f"IF(abs(double(`{column}`)) < double('inf'), double(`{column}`), NULL)"


def _percentile_approx_sql(value_sql: str, probabilities: Sequence[float]) -> str:
    probabilities_sql = ", ".join(
        f"{min(max(probability, 0.0), 1.0)!r}D" for probability in probabilities
    )
    return (
        f"percentile_approx({value_sql}, array({probabilities_sql}), {SKETCH_ACCURACY})"
    )


def _count_and_sketch(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> list[tuple]:
    value_exprs = map(_finite_or_null_sql, columns)
    return list(
        compute_sketches(
            df,
            *(
                f"struct(count({expr}), {_percentile_approx_sql(expr, probabilities)})"
                for expr in value_exprs
            ),
        )
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Estimate quantiles of the finite values in one scan, with relative rank error at most 1/``SKETCH_ACCURACY``."""
    return {
        column: Quantiles(
            count, dict(zip(probabilities, estimates or [None] * len(probabilities)))
        )
        for column, (count, estimates) in zip(
            columns, _count_and_sketch(df, columns, probabilities)
        )
    }


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    max_sorted: int = MAX_SORTED_VALUES,
) -> dict[str, Quantiles]:
    """Compute quantiles of each column's n finite values, interpolated linearly at position p * (n - 1).

    Scans ``df`` twice for up to about 65 million rows, and twice more for each further factor of
    about 300. No task sorts more than ``max_sorted`` values per quantile, or 5,000 if that is larger.
    """
    bound_probabilities = [
        probability + offset
        for probability in probabilities
        for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    quantiles, brackets = {}, []
    for column, (count, estimates) in zip(
        columns, _count_and_sketch(df, columns, bound_probabilities)
    ):
        quantiles[column] = Quantiles(count, dict.fromkeys(probabilities))
        for index, probability in enumerate(probabilities if count else ()):
            brackets.append(
                _Bracket(
                    column, probability, probability * (count - 1), most_inside=count
                )
            )
            brackets[-1].narrow(probability, estimates[2 * index : 2 * index + 2])

    while oversized := [
        bracket
        for bracket in brackets
        if bracket.most_inside > max(max_sorted, _MIN_SKETCH_VALUES)
    ]:
        _narrow_brackets(df, oversized)

    if brackets:
        adjacent_values = df.selectExpr(
            *(bracket.neighbours() for bracket in brackets)
        ).first()
        for bracket, (lower, upper) in zip(brackets, adjacent_values):
            quantiles[bracket.column].at[bracket.probability] = lower + (
                upper - lower
            ) * (bracket.position % 1)
    return quantiles


def _narrow_brackets(df: DataFrame, brackets: Sequence[_Bracket]) -> None:
    counts = df.selectExpr(
        *(
            f"array({bracket.passed()}, count({bracket.inside()}))"
            for bracket in brackets
        )
    ).first()
    relative_ranks = []
    for bracket, (num_below, num_inside) in zip(brackets, counts):
        bracket.most_inside = num_inside
        relative_ranks.append((bracket.position - num_below) / max(num_inside, 1))
    bound_exprs = (
        _percentile_approx_sql(
            bracket.inside(), (rank - _BRACKET_MARGIN, rank + _BRACKET_MARGIN)
        )
        for bracket, rank in zip(brackets, relative_ranks)
    )
    for bracket, rank, approx_bounds in zip(
        brackets, relative_ranks, compute_sketches(df, *bound_exprs)
    ):
        bracket.narrow(rank, approx_bounds)


def median_from_counts(
    value_col: str, cumulative_count_col: str, total_count_col: str
) -> Column:
    """Build a median aggregate over rows of distinct values with their cumulative and total counts."""
    doubled_count = 2 * col(cumulative_count_col)
    lower = F.min(when(doubled_count >= col(total_count_col), col(value_col)))
    upper = F.min(when(doubled_count > col(total_count_col), col(value_col)))
    return (lower + upper) / 2


def group_medians(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, for groups of any size."""
    counts = materialize(
        df.filter(col(column).isNotNull()).groupBy(*group_cols, column).count(),
        "value-counts",
    )
    cumulative_counts = with_running_sums(
        with_slice(counts, column),
        group_cols,
        ["slice"],
        [column],
        {"seen": col("count")},
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        median_from_counts(column, "seen", "total_seen").alias("median")
    )


def quantiles_from_counts(
    counts: DataFrame, group_cols: Sequence[str], column: str, probability: float
) -> DataFrame:
    """Compute each group's exact, interpolated ``quantile`` from rows holding a value and its ``count``."""
    cumulative_counts = with_running_sums(
        with_slice(counts, column),
        group_cols,
        ["slice"],
        [column],
        {"seen": col("count")},
    )
    position = probability * (col("total_seen") - 1)
    lower, upper = (
        F.min(when(col("seen") > round_fn(position), col(column)))
        for round_fn in (floor, ceil)
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        (lower + (upper - lower) * F.max(position % 1)).alias("quantile")
    )
