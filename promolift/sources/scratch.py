"""Store intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from promolift.session import CLEAN_CHECKPOINTS_KEY
from promolift.sources.folders import HadoopDirectory

_setup_lock = threading.Lock()
# Python has already pickled the elements. Serializing them again would add a copy to every read.
_STATE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder inside the one that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out, and then gets a temporary folder until it ends.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir:
                if not sc.master.startswith("local"):
                    raise RuntimeError(
                        "Set spark.checkpoint.dir to a folder that all executors can reach"
                    )
                checkpoint_dir = tempfile.mkdtemp(prefix="promolift-")
                atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory.

    Like Spark's own checkpoints, scratch data is retained unless checkpoint cleanup is enabled for
    the session. In that case, the directory created here is deleted when the application exits.
    """
    scratch_dir = HadoopDirectory(
        spark, f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    )
    if spark.conf.get(CLEAN_CHECKPOINTS_KEY, "false").lower() == "true":
        scratch_dir.create_until_exit()
    return f"{scratch_dir.location}/{purpose}"


def materialize(
    table: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``table`` to scratch Parquet files and read it back, to avoid recomputing it on each use."""
    spark = table.sparkSession
    location = new_scratch_location(spark, purpose)
    table.write.partitionBy(*partition_by).parquet(location)
    return spark.read.schema(table.schema).parquet(location)


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint ``table``. Unlike ``materialize``, this preserves partitioning and row order within partitions."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[None]:
    """Eagerly cache ``table`` for the duration of the context. Unlike ``materialize``, this leaves no files."""
    try:
        table.persist().count()
        yield
    finally:
        table.unpersist()


class CheckpointedState:
    """Holds the ``current`` RDD of an iterative algorithm, cached at each step and checkpointed periodically.

    Lost partitions are recomputed from the latest checkpoint. Once a checkpoint completes, this
    instance's previous one is deleted, so storage does not grow with the number of steps.
    """

    def __init__(self, spark: SparkSession, initial_rdd: RDD, checkpoint_every: int):
        get_shared_dir(spark)
        self._spark = spark
        self._checkpoint_every = checkpoint_every
        self._steps = 0
        self.current = initial_rdd.persist(_STATE_STORAGE_LEVEL)
        self._cached = [self.current]
        self._checkpointed = []

    def advance(self, step_fn: Callable) -> None:
        """Apply ``step_fn`` to every element. An action should already have materialized the current state."""
        self._release(
            keep_caches=1,
            keep_checkpoints=(
                1 if self.current.isCheckpointed() else len(self._checkpointed)
            ),
        )
        self.current, self._steps = (
            self.current.map(step_fn).persist(_STATE_STORAGE_LEVEL),
            self._steps + 1,
        )
        self._cached.append(self.current)
        if self._steps % self._checkpoint_every == 0:
            self.current.checkpoint()
            self._checkpointed.append(self.current)

    def close(self) -> None:
        """Release all caches and checkpoints. Any results still needed must be written elsewhere first."""
        self._release(keep_caches=0, keep_checkpoints=0)

    def _release(self, keep_caches: int, keep_checkpoints: int) -> None:
        while len(self._cached) > keep_caches:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep_checkpoints:
            if checkpoint_path := self._checkpointed.pop(0).getCheckpointFile():
                HadoopDirectory(self._spark, checkpoint_path).remove()
