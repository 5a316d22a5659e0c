"""Tests for persisted tables and the shared scratch directory."""

import math
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from promolift.sources import saved
from promolift.sources.saved import (
    BucketSpec,
    SavedResultNotFoundError,
    ModelStore,
    TableStore,
)
from promolift.sources.scratch import materialize, get_shared_dir
from promolift.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key string, x double")


@pytest.mark.parametrize("kind", [TableStore, ModelStore])
def test_load_from_empty_location_raises(spark, location, kind):
    assert not kind(spark, location).exists()
    with pytest.raises(SavedResultNotFoundError, match=location):
        kind(spark, location).load()


def test_save_overwrites_table_without_affecting_existing_readers(
    spark, location, pairs
):
    store = TableStore(spark, location)
    first_version_df = store.save(pairs(("a", math.inf), ("b", None)))
    store.save(first_version_df.filter("key = 'a'").withColumn("x", -col("x")))
    assert_rows_equal(TableStore(spark, location).load(), [("a", -math.inf)])
    assert_rows_equal(first_version_df, [("a", math.inf), ("b", None)])
    assert store.superseded() == [f"{location}/v000001"]


def test_failed_write_preserves_saved_table_and_unrelated_files(spark, location, pairs):
    store = TableStore(spark, location)
    store.save(pairs(("a", 1.0)))
    unrelated_file = Path(location, "notes.txt")
    unrelated_file.write_text("keep")
    with pytest.raises(Exception, match="disk on fire"):
        store.save(
            spark.range(4).selectExpr(
                "IF(id = 3, raise_error('disk on fire'), 'b') AS key", "2D AS x"
            )
        )
    assert_rows_equal(store.load(), [("a", 1.0)])
    assert_rows_equal(store.save(pairs(("c", 3.0))), [("c", 3.0)])
    assert unrelated_file.read_text() == "keep"


@pytest.mark.parametrize("merge_at", [2, 12])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    spark, location, pairs, monkeypatch, merge_at
):
    monkeypatch.setattr(saved, "MERGE_AT", merge_at)
    store = TableStore(spark, location)
    store.upsert(
        pairs(("a", 1.0), ("a", 2.0), ("b", 3.0), ("c", 4.0), ("d", 5.0)), ["key"]
    )
    store.upsert(
        pairs(("a", 6.0), ("e", 7.0)),
        ["key"],
        clear=pairs(("a", None), ("b", None), ("c", None)),
    )
    store.upsert(pairs(("b", 8.0), ("b", 9.0)), ["key"], batch=2)
    assert store.note("batch") == 2
    store.upsert(pairs(), ["key"], clear=pairs(("e", None)))
    assert_rows_equal(store.load(), [("a", 6.0), ("b", 8.0), ("b", 9.0), ("d", 5.0)])


def test_append_keeps_duplicates_and_cannot_be_mixed_with_upsert(
    spark, location, pairs
):
    store = TableStore(spark, location)
    for _ in range(3):
        store.append(pairs(("a", 1.0)))
    with pytest.raises(ValueError, match="another key"):
        store.upsert(pairs(("a", 2.0)), ["key"])
    assert_rows_equal(store.load(), [("a", 1.0)] * 3)


@pytest.mark.parametrize("by_key", [False, True])
def test_rows_written_scale_with_change_size_not_table_size(
    spark, location, pairs, by_key
):
    store = TableStore(spark, location)
    expected = {str(index): 0.0 for index in range(200_000)}
    store.save(pairs(*expected.items()))
    for batch in range(1, 61):
        changes = {
            str(5 * batch + offset if by_key else -10 * batch - offset): float(batch)
            for offset in range(10)
        }
        expected |= changes
        if by_key:
            store.upsert(
                pairs(*changes.items()).coalesce(1),
                ["key"],
                pairs((str(5 * batch - 1), None)),
                batch=batch,
            )
            del expected[str(5 * batch - 1)]
        else:
            store.append(pairs(*changes.items()).coalesce(1), batch=batch)
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in Path(location).rglob("*.parquet")
    )
    assert rows_written - 200_000 <= 4 * 600
    assert (
        len(list(Path(location).iterdir())) - len(store.superseded())
        <= saved.MERGE_AT + 2
    )
    assert store.note("batch") == 60 and sorted(store.load().collect()) == sorted(
        expected.items()
    )


def test_upserts_are_compacted_once_larger_than_base_table(
    spark, location, pairs, monkeypatch
):
    monkeypatch.setattr(saved, "MERGE_AT", 3)
    store = TableStore(spark, location)
    store.save(pairs(("a", 1.0)), partition_by=["x"])
    for key in "bc":
        store.upsert(pairs((key, 2.0)), ["key"])
    assert len(store.superseded()) == 3 and Path(store.latest().data, "x=2.0").is_dir()
    assert_rows_equal(store.load(), [("a", 1.0), ("b", 2.0), ("c", 2.0)])


@pytest.mark.parametrize("merge_at", [2, 12])
def test_lookup_prunes_buckets_and_reflects_upserts_and_compaction(
    spark, location, monkeypatch, merge_at
):
    monkeypatch.setattr(saved, "MERGE_AT", merge_at)
    TableStore(spark, location, BucketSpec("id", 5)).save(
        spark.range(50).withColumn("x", lit(0))
    )
    store = TableStore(spark, location)
    keys_df = spark.range(1).selectExpr("int(7) AS id")
    for step in (1, 2):
        store.upsert(
            spark.range(0, 80, step).withColumn("x", lit(step)),
            ["id"],
            clear=spark.range(3, 5),
        )
    assert_rows_equal(
        store.load(), [(key, 2 - key % 2) for key in range(80) if key != 3]
    )
    assert_rows_equal(store.lookup(spark.range(2, 6)), [(2, 2), (4, 2), (5, 1)])
    assert_rows_equal(matched_df := store.lookup(keys_df), [(7, 1)])
    assert (
        len({Path(file).parent.name for file in matched_df.inputFiles()}) == 1
        and store.lookup(keys_df.limit(0)).isEmpty()
    )
    with pytest.raises(ValueError, match="must include id|another key"):
        store.upsert(store.load(), ["x"])


def test_skewed_bucket_is_written_by_multiple_tasks(spark, location):
    skewed_df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
    try:
        TableStore(spark, location, BucketSpec("key", 16)).save(skewed_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(location).rglob("*.parquet")
        )
        < 130_000
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
