"""SparkSession configuration and helpers for parallelism and concurrent job submission."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CLEAN_CHECKPOINTS_KEY = "spark.cleaner.referenceTracking.cleanCheckpoints"

DEFAULT_SPARK_CONF = {
    CLEAN_CHECKPOINTS_KEY: "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A full analysis generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs about a millisecond per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams accept arbitrarily late events, so their state is unbounded and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration. The library also works with any other session."""
    builder = SparkSession.builder.appName("promolift").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a wide transformation."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int | None = None
) -> list:
    """Run independent Spark actions concurrently, at most ``at_once`` at a time, and return their results in order.

    If one fails or the caller is interrupted, the others are cancelled rather than left to run for hours.
    """
    sc = spark.sparkContext
    job_tag = f"side-by-side-{uuid.uuid4().hex}"

    def run_with_job_tag(action: Callable[[], object]) -> object:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(at_once or max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_job_tag), action)
            for action in actions
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            while running := [
                future
                for future in futures
                if not future.cancel() and not future.done()
            ]:
                sc.cancelJobsWithTag(job_tag)
                wait(running, timeout=0.1)
        return [future.result() for future in futures]
