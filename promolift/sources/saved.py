"""Versioned table and model storage with atomic commits.

Each write goes to a new version directory, such as ``<location>/v000001/data``, and is committed
only once its ``notes.json`` metadata file is written. Readers therefore see either the old or the
new version, never a partial write, and a job can read the table it is overwriting. Nothing is
deleted: ``superseded`` lists the directories that a retention policy may remove.
"""

import json
import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from promolift.boosting.ensemble import Ensemble
from promolift.operators.bloom import bloom_filter_rows
from promolift.sources.folders import HadoopDirectory

# Compact similarly sized deltas once this many accumulate, to limit the directories that readers open.
MERGE_AT = 12

_BUCKET_COLUMN = "bucket_no"


class SavedResultNotFoundError(FileNotFoundError):
    """Raised when a location has no committed table or model."""

    def __init__(self, location: str):
        super().__init__(f"Nothing is saved at {location}")


@dataclass(frozen=True)
class Version:
    """A snapshot or delta. A compacted delta replaces versions from ``replaces_from`` on; ``size`` is their total bytes."""

    number: int
    data: str
    is_change: bool
    notes: dict
    size: int = 0
    replaces_from: int | None = None


class BucketSpec(NamedTuple):
    """Hash-partitions rows into ``count`` bucket directories by one column, so lookups can prune buckets."""

    column: str
    count: int

    def number(self) -> Column:
        return pmod(xxhash64(self.column), lit(self.count))


class VersionedStore:
    """Manages the versions at one location. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, location)
        self.location = self._folder.location

    def exists(self) -> bool:
        return any(self._versions())

    def latest(self) -> Version:
        for version in self._versions():
            return version
        raise SavedResultNotFoundError(self.location)

    def note(self, name: str, default=None):
        """Return the metadata value stored under ``name`` by the latest commit, or ``default``."""
        return self.latest().notes.get(name, default) if self.exists() else default

    def superseded(self) -> list[str]:
        """Return the version directories that new readers no longer need."""
        active_numbers = [version.number for version in self._current()]
        obsolete_numbers = (
            number
            for number in self._numbers()
            if number < active_numbers[-1] and number not in active_numbers
        )
        return [f"{self.location}/v{number:06}" for number in obsolete_numbers]

    def _numbers(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self._folder.names("v*")
            if re.fullmatch(r"v[0-9]{6,}", name)
        )

    def _versions(self) -> Iterator[Version]:
        """Yield committed versions, newest first, skipping deltas that were compacted into a later one."""
        upper_bound = math.inf
        for number in reversed(self._numbers()):
            if number < upper_bound and (
                metadata_json := self._folder.read_text(f"v{number:06}/notes.json")
            ):
                version = Version(
                    number,
                    f"{self.location}/v{number:06}/data",
                    **json.loads(metadata_json),
                )
                upper_bound = version.replaces_from or number
                yield version

    def _current(self) -> list[Version]:
        """Return the latest full snapshot, followed by the deltas committed since."""
        versions = []
        for version in self._versions():
            versions.insert(0, version)
            if not version.is_change:
                return versions
        raise SavedResultNotFoundError(self.location)

    def _next_number(self) -> int:
        return max(self._numbers(), default=0) + 1

    def _publish(
        self,
        write_fn: Callable[[str], None],
        notes: dict,
        is_change: bool = False,
        replaces: Sequence[Version] = (),
    ) -> None:
        version_dir = f"v{self._next_number():06}"
        write_fn(f"{self.location}/{version_dir}/data")
        size = sum(version.size for version in replaces) or self._folder.size(
            version_dir
        )
        replaces_from = min(
            (version.replaces_from or version.number for version in replaces),
            default=None,
        )
        metadata = {
            "is_change": is_change,
            "notes": notes,
            "size": size,
            "replaces_from": replaces_from,
        }
        self._folder.write_text(f"{version_dir}/notes.json", json.dumps(metadata))


class ModelStore(VersionedStore):
    """Stores an MLlib pipeline in its native format, or a boosted tree ensemble as a Parquet table of nodes."""

    def save(self, model: PipelineModel | Ensemble, **notes) -> None:
        """Replace the saved model."""
        if isinstance(model, Ensemble):
            self._publish(
                model.as_table(self.spark).coalesce(1).write.parquet,
                notes | {"trees": model.description()},
            )
        else:
            self._publish(model.save, notes)

    def load(self) -> PipelineModel | Ensemble:
        version = self.latest()
        if "trees" in version.notes:
            return Ensemble.from_table(
                self.spark.read.parquet(version.data), **version.notes["trees"]
            )
        return PipelineModel.load(version.data)


class TableStore(VersionedStore):
    """A versioned Parquet table. Between full saves it accepts either appends or upserts on a consistent key.

    If ``buckets`` is set, full saves are bucketed. Deltas inherit the bucketing of their base snapshot,
    and the upsert key must then include the bucket column. The layout is transparent to readers.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: BucketSpec | None = None
    ):
        super().__init__(spark, location)
        self.buckets = buckets

    def save(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes
    ) -> DataFrame:
        """Overwrite the table and return the saved snapshot."""
        self._save(
            rows, {**notes, "partition_by": list(partition_by), "buckets": self.buckets}
        )
        return self.load()

    def save_parts(self, column: str, partitions: Mapping[str, DataFrame]) -> DataFrame:
        """Overwrite the table with one DataFrame per partition, keyed by path-safe values of ``column``.

        Unlike ``save``, this avoids a per-task sort on the partition column.
        """
        if self.buckets:
            raise ValueError("A table in buckets can have no partitions")

        def write_partitions(location: str) -> None:
            for value, partition_df in partitions.items():
                partition_df.write.parquet(f"{location}/{column}={value}")

        schema = StructType(list(next(iter(partitions.values())).schema)).add(
            column, "string"
        )
        self._publish(
            write_partitions,
            {"partition_by": [column], "buckets": None, "schema": schema.jsonValue()},
        )
        return self.load()

    def append(self, rows: DataFrame, **notes) -> None:
        if self.exists():
            self._add_change(rows, [], notes)
        else:
            self.save(rows, **notes)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        clear: DataFrame | None = None,
        **notes,
    ) -> None:
        """Upsert ``rows``, replacing all saved rows with the same non-null key. Only the delta is written.

        Saved rows whose key is in ``clear`` are deleted even if ``rows`` has no replacement for them.
        """
        if not self.exists():
            self.save(rows, **notes)
            return
        delta_df = rows.withColumn("_live", lit(True))
        if clear is not None:
            delta_df = delta_df.unionByName(
                clear.select(*key, lit(False).alias("_live")), allowMissingColumns=True
            )
        self._add_change(
            delta_df.withColumn("_version", lit(self._next_number())), list(key), notes
        )

    def load(self) -> DataFrame:
        """Return the current state of the table. Later writes do not affect the returned DataFrame."""
        return self._merged(self._current(), self._read)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df`` on the bucket column, plus some false positives. Scans only matching buckets.

        A Bloom filter is applied at scan time to avoid a shuffle on that column, which may be heavily
        skewed. ``keys_df`` is read several times, so it should be cached or materialized.
        """
        versions = self._current()
        if not (bucket_config := versions[0].notes.get("buckets")):
            raise ValueError(f"{self.location} was not saved in buckets")
        buckets = BucketSpec(*bucket_config)
        schema = StructType.fromJson(versions[0].notes["schema"])
        typed_keys_df = keys_df.select(
            col(buckets.column).cast(schema[buckets.column].dataType)
        )
        bucket_ids = ",".join(
            str(bucket_id)
            for (bucket_id,) in typed_keys_df.select(buckets.number())
            .distinct()
            .collect()
        )

        def read_buckets(subset: Sequence[Version]) -> DataFrame:
            return bloom_filter_rows(
                self._read(subset, f"{_BUCKET_COLUMN}={{{bucket_ids}}}"),
                typed_keys_df,
                buckets.column,
            )

        return self._merged(versions, read_buckets)

    def written_rows(self) -> DataFrame:
        """Return the current rows plus some superseded by upserts. Unlike ``load``, this needs no join."""
        base, *deltas = self._current()
        base_df = self._read([base])
        if not deltas or not deltas[0].notes["key"]:
            return self.load()
        return base_df.unionByName(
            self._read(deltas).filter("_live").select(base_df.columns)
        )

    def _merged(
        self,
        versions: Sequence[Version],
        read_fn: Callable[[Sequence[Version]], DataFrame],
    ) -> DataFrame:
        base, *deltas = versions
        base_df = read_fn([base])
        if not deltas:
            return base_df
        key = deltas[0].notes["key"]
        delta_df = read_fn(deltas)
        if not key:
            return base_df.unionByName(delta_df)
        unchanged_df = base_df.join(delta_df.select(key), key, "left_anti").select(
            base_df.columns
        )
        return unchanged_df.unionByName(
            _get_latest_records(delta_df, key).filter("_live").select(base_df.columns)
        )

    def _read(
        self, versions: Sequence[Version], dir_glob: str | None = None
    ) -> DataFrame:
        """Read the given versions, optionally restricted to subdirectories matching ``dir_glob``."""
        notes, paths = versions[-1].notes, [version.data for version in versions]
        if dir_glob:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in HadoopDirectory(self.spark, path).names(dir_glob)
            ]
        reader = self.spark.read.schema(StructType.fromJson(notes["schema"]))
        return reader.parquet(*paths, recursiveFileLookup=bool(notes.get("buckets")))

    def _save(self, rows: DataFrame, notes: dict, **publish_kwargs) -> None:
        """Write a version using the partitioning or bucketing specified in ``notes``."""
        writer = rows.write.partitionBy(*notes["partition_by"])
        if notes["buckets"]:
            buckets = BucketSpec(*notes["buckets"])
            if notes["partition_by"] or _BUCKET_COLUMN in rows.columns:
                raise ValueError(
                    f"A table in buckets can have no partitions, and no column called {_BUCKET_COLUMN}"
                )
            # Rebalance so that multiple tasks can write a skewed bucket.
            bucketed_df = rows.withColumn(_BUCKET_COLUMN, buckets.number()).hint(
                "rebalance", _BUCKET_COLUMN
            )
            writer = bucketed_df.sortWithinPartitions(
                _BUCKET_COLUMN, buckets.column
            ).write.partitionBy(_BUCKET_COLUMN)
        self._publish(
            writer.parquet,
            {**notes, "schema": rows.schema.jsonValue()},
            **publish_kwargs,
        )

    def _add_change(self, rows: DataFrame, key: list[str], notes: dict) -> None:
        base, *deltas = self._current()
        if any(version.notes["key"] != key for version in deltas):
            raise ValueError(
                f"{self.location} holds changes by another key; save it whole first"
            )
        if (buckets := base.notes.get("buckets")) and key and buckets[0] not in key:
            raise ValueError(
                f"The key of a change to {self.location} must include {buckets[0]}"
            )
        delta_notes = {**notes, "key": key, "partition_by": [], "buckets": buckets}
        self._save(rows, delta_notes, is_change=True)

        deltas.append(self.latest())
        to_compact = _select_versions_to_compact([base, *deltas] if key else deltas)
        if len(to_compact) < MERGE_AT:
            return
        if to_compact[0] is base:
            self._save(
                self.load(),
                {
                    **notes,
                    "partition_by": base.notes["partition_by"],
                    "buckets": buckets,
                },
            )
        else:
            compacted_df = (
                _get_latest_records(self._read(to_compact), key)
                if key
                else self._read(to_compact).hint("rebalance")
            )
            self._save(compacted_df, delta_notes, is_change=True, replaces=to_compact)


def _get_latest_records(delta_df: DataFrame, key: Sequence[str]) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(key).orderBy(desc("_version")))
    return delta_df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def _select_versions_to_compact(versions: Sequence[Version]) -> Sequence[Version]:
    """Return the versions starting at the first one that is no larger than all later versions combined.

    Compacting only these at least doubles the size of the version holding a row, so each row is
    rewritten a logarithmic number of times.
    """
    for index, version in enumerate(versions):
        if version.size <= sum(later.size for later in versions[index + 1 :]):
            return versions[index:]
    return []
