"""Helpers for building small test DataFrames and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from promolift.queries.statements import build_statement
from promolift.schemas import COMPLETED, RECEIVED, TABLE_SCHEMAS, TRANSACTION, VIEWED
from promolift.sources.folders import HadoopDirectory
from promolift.sources.saved import BucketSpec, TableStore
from promolift.sources.tables import create_small_dataframe

_SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "VARCHAR[]": "array<string>",
}
_EVENT_TYPE_BY_CODE = {"r": RECEIVED, "v": VIEWED, "c": COMPLETED, "t": TRANSACTION}


def get_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of input table ``name``. Rows must follow its column order."""
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS[name].toDDL())


def parse_event_rows(histories: dict[str | None, str]) -> list[tuple]:
    """Parse tokens such as ``v24:oa`` (viewed oa at hour 24) or ``t48:6`` (paid 6) into transcript rows."""
    rows = []
    for person, history in histories.items():
        for token in history.split():
            hour, payload = token[1:].split(":")
            key = "amount" if token[0] == "t" else "offer"
            rows.append(
                (
                    person,
                    _EVENT_TYPE_BY_CODE[token[0]],
                    int(hour),
                    {key: payload, "a_later_key": "1"},
                    len(rows) + 1,
                )
            )
    return rows


def make_transcript_df(spark: SparkSession, **histories: str) -> DataFrame:
    return table(spark, "transcript", parse_event_rows(histories))


def make_portfolio_df(spark: SparkSession, **durations: float | None) -> DataFrame:
    return table(
        spark,
        "portfolio",
        [(offer, "bogo", 5, 2, days, ["web"]) for offer, days in durations.items()],
    )


def run_sql(data_dir: str, sql: str, **overrides: object) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB. Each override replaces an input table with another table's name or in-memory data."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        if isinstance(source := overrides.get(name, name), str):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{source}.parquet')"
            )
        else:
            connection.register(name, source)
    return connection.sql(sql)


def run_reference_query(data_dir: str, name: str, **overrides: object) -> pd.DataFrame:
    """Return the result of reference query ``name``, optionally overriding some input tables."""
    return run_sql(data_dir, build_statement(name), **overrides).df()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference_query(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as reference query ``name``."""
    expected = run_sql(data_dir, build_statement(name))
    expected_dtypes = [
        (column, _SQL_TYPES.get(str(sql_type), str(sql_type)))
        for column, sql_type in zip(expected.columns, expected.types)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows_equal(df, expected.fetchall())


def pairwise_auc(labels: Iterable[bool], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels, scores = np.asarray(labels, dtype=bool), np.asarray(scores, dtype=float)
    return float(
        np.mean(
            [
                (np.sign(score - scores[~labels]).mean() + 1) / 2
                for score in scores[labels]
            ]
        )
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def max_partition_size(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def only_readable(saved: TableStore, value: Column) -> Iterator[None]:
    """Temporarily corrupt all Parquet files of a bucketed table, except those in the bucket for ``value``."""
    bucket_spec = BucketSpec(*saved.note("buckets"))
    (bucket_id,) = (
        saved.spark.range(1)
        .select(value.alias(bucket_spec.column))
        .select(bucket_spec.number())
        .first()
    )
    other_files = [
        file
        for file in Path(saved.location).rglob("*.parquet")
        if not file.parent.name.endswith(f"={bucket_id}")
    ]
    original_contents = [file.read_bytes() for file in other_files]
    assert other_files
    for file in other_files:
        file.write_text("made unreadable for the test")
    yield
    for file, content in zip(other_files, original_contents):
        file.write_bytes(content)


def fail_after_next_write() -> AbstractContextManager:
    """Simulate a job failure immediately after the next table or model is fully saved."""
    write_text = HadoopDirectory.write_text

    def write_then_fail(*args):
        write_text(*args)
        raise OSError("power cut")

    return patch.object(HadoopDirectory, "write_text", write_then_fail)
