"""Utilities for bounding disk usage, broadcast size and sample size."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from ordermason.llm.columns import unique_column_name
from ordermason.session import materialize

BROADCAST_LIMIT_BYTES = 32 * 2**20
_BYTES_PER_FIELD = 16


@contextmanager
def settings(spark: SparkSession, preferred: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``preferred`` configs that are not already set on the session."""
    unset_keys = [key for key in preferred if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, preferred[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override the config ``key``, which must be set or have a default."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    cleanup_config = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(df.sparkSession, cleanup_config):
        return materialize(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if its estimated size is within the limit.

    Spark would only learn the size after starting to shuffle the texts on the other side of the
    join. Above the limit, a regular join is used and Spark splits skewed partitions.
    """
    row_bytes = octet_length(to_json(struct("*"))) + _BYTES_PER_FIELD * len(df.columns)
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= BROADCAST_LIMIT_BYTES else df


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of up to ``size`` distinct rows, chosen and sorted by hash."""
    row_hash = xxhash64(*df.columns)
    # Downsample first to keep the final top-N small regardless of the partition count.
    fraction = size / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )


def add_cumulative_offsets(
    df: DataFrame,
    key: str,
    chunk: Column,
    order_by: Sequence[str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the running total of ``amount`` over preceding rows per ``key``.

    ``chunk`` must be non-decreasing when sorted by ``order_by``. Each chunk is summed separately
    and only the chunk totals are combined per key, so a hot key is spread over many tasks.
    """
    chunked = df.withColumns({"_chunk": chunk, "_amount": amount})
    total = F.sum("_amount")
    preceding_total = (
        F.sum(total).over(Window.partitionBy(key).orderBy("_chunk")) - total
    )
    chunk_offsets = chunked.groupBy(key, "_chunk").agg(preceding_total.alias("_base"))
    running_window = Window.partitionBy(key, "_chunk").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset = col("_base") + total.over(running_window) - col("_amount")
    return chunked.join(chunk_offsets, [key, "_chunk"]).select(
        *df.columns, offset.alias(name)
    )


def attach_lookup(
    df: DataFrame, key: Column, lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``key`` to the first column of a materialized ``lookup``, which must be unique.

    Returns ``df`` with the matching row (or null) as an extra struct column, and that column's
    name, which is chosen not to collide with existing columns.
    """
    name = unique_column_name(df, "facts")
    join_key = unique_column_name(df, "key")
    packed = (
        broadcast_if_small(lookup)
        .select(lookup.columns[0], struct("*"))
        .toDF(join_key, name)
    )
    return (
        df.withColumn(join_key, key).join(packed, join_key, "left").drop(join_key),
        name,
    )
