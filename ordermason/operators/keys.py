"""Joins and aggregations by key that preserve parallelism under data skew."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from ordermason.functions.frames import union_all
from ordermason.functions.numbers import coalesce_zero

_ANY_NUMBER_OF_PARTITIONS = 2**31 - 1
_TABLE = "LogicalRelation"
_UNKNOWN_SIZE = 2**63 - 1
# Compressed input expands roughly 20x in a task's hash tables and sort buffers.
INPUT_BYTES_PER_TASK = 8 * 2**20


def estimate_shuffle_partitions(df: DataFrame, extra_bytes: int = 0) -> int:
    """Return a shuffle partition count that scales with input size to bound the data per task.

    Adaptive query execution (AQE) cannot exceed the session's partition count, and coalesces
    partitions by compressed size.
    """
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min_partitions, (estimate_input_bytes(df) + extra_bytes) // INPUT_BYTES_PER_TASK
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source tables of ``df`` from plan statistics, without a scan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    # Count only tables: Spark can greatly overestimate other sources, such as a cached join.
    tables = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == _TABLE
    ]
    sizes = [int(str(table.stats().sizeInBytes())) for table in tables]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def join_skewed(
    skewed_df: DataFrame,
    aggregated_df: DataFrame,
    on: list[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join ``skewed_df``, which may contain hot keys, to an aggregate with one row per key.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate on the
    join key does not, because the join reuses its partitioning. A no-op ``coalesce`` hides that
    partitioning from the planner. The aggregate is then broadcast if it is small enough, and
    otherwise shuffled so that the rows of a hot key can be split across tasks.
    """
    return skewed_df.join(aggregated_df.coalesce(_ANY_NUMBER_OF_PARTITIONS), on, how)


def sort_with_salted_ties(df: DataFrame, *sort_cols: Column) -> DataFrame:
    """Sort ``df``, salting with the input partition id so that ties can span multiple tasks."""
    return df.orderBy(*sort_cols, spark_partition_id())


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per ``key``; nulls rank lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*").select(*df.columns)


def filter_newer_records(
    updates: DataFrame, existing: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the updates that have a new key or are newer by ``order_by`` than the existing row.

    Existing rows whose first ``order_by`` column is null come from a bulk load, and any update
    supersedes them.
    """
    applied_versions = existing.filter(col(order_by[0]).isNotNull()).select(
        *key, struct(*order_by).alias("_applied")
    )
    is_newer = col("_applied").isNull() | (struct(*order_by) > col("_applied"))
    return (
        updates.join(applied_versions, list(key), "left")
        .filter(is_newer)
        .select(*updates.columns)
    )


def add_to_totals(
    deltas: DataFrame, totals: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``deltas``, whose non-key columns must be additive."""
    metric_cols = [name for name in deltas.columns if name not in key]
    sums = [coalesce_zero(F.sum(name)).alias(name) for name in metric_cols]
    return (
        union_all([deltas.withColumn("_changed", lit(True)), totals])
        .groupBy(*key)
        .agg(*sums, bool_or("_changed").alias("_changed"))
        .filter("_changed")
        .drop("_changed")
    )


def measure_at_dates(
    contractors: DataFrame,
    orders: DataFrame,
    dates: Sequence[date],
    **measures: Callable[[date], Column],
) -> DataFrame:
    """Evaluate each measure over orders, returning one row per contractor and ``snapshot_date``.

    ``contractors`` must have one row per id. Each measure maps a date to an aggregate expression.
    All dates are computed in one aggregation, so orders are neither duplicated per date nor
    collected per contractor. Measures are null for a contractor without orders.
    """
    dates = sorted(set(dates))
    metrics = orders.groupBy("contractor_id").agg(
        *[
            measure(snapshot_date).alias(f"{name}_{index}")
            for index, snapshot_date in enumerate(dates)
            for name, measure in measures.items()
        ]
    )
    snapshots = [
        struct(
            lit(snapshot_date).alias("snapshot_date"),
            *[col(f"{name}_{index}").alias(name) for name in measures],
        )
        for index, snapshot_date in enumerate(dates)
    ]
    return contractors.join(metrics, "contractor_id", "left").select(
        *contractors.columns, inline(array(*snapshots))
    )
