"""Session settings, shared scratch space and helpers for running Spark jobs."""

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

# Settings that only take effect when the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache holds, which would force
    # recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

PREFERRED_SETTINGS = {
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Arrow batches are copied off-heap several times, and both the JVM and Python allocators
    # retain that memory. By default, a batch of long strings can reach 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # The streams accept arbitrarily late events, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_spark_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a configured Spark session. Resource sizing is left to the cluster."""
    builder = SparkSession.builder.appName("ordermason")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply any preferred settings not already configured.

    Feed timestamps are naive UTC, so any other time zone would shift day and month boundaries.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(PREFERRED_SETTINGS)
    if _is_local(spark):
        # The default of 200 would give every stream 200 state stores on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scratch_folder(spark: SparkSession) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = tempfile.mkdtemp(prefix="ordermason-")
        spark.sparkContext.setCheckpointDir(base_dir)
    return f"{base_dir.rstrip('/')}/ordermason-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing to shared scratch space and reading back."""
    folder = scratch_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame, up_front: bool = True) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed.

    ``up_front`` populates the cache eagerly, giving Spark accurate sizes for join planning.
    """
    rows.persist()
    try:
        if up_front:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``func`` on each item in a thread pool so independent Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
