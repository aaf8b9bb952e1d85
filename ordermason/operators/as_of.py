"""As-of (point-in-time) joins: match each row to the version of its key in effect at that time.

Rows and versions are unioned into one timeline and sorted. The cost therefore scales with the sum
of their row counts, whereas a range join would scale with the product.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, max_by, struct, when

from ordermason.functions.frames import union_all
from ordermason.operators.ranges import assign_range_partitions


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: Sequence[str], at: str, since: str
) -> DataFrame:
    """Left join each row to the latest version of its key with ``since <= at``.

    A null ``since`` means no lower bound. Each key must have at most one version per timestamp.
    Versions are forward-filled as whole records, so a null field never inherits an older value.
    Each key is sorted in a single task, so use this when keys have few rows, such as one per day;
    otherwise use :func:`ranged_as_of_join`.
    """
    timeline = _build_timeline(rows, versions, key, at, since)
    return _forward_fill_versions(timeline, key).select(*rows.columns, "_version.*")


def ranged_as_of_join(
    rows: DataFrame, versions: DataFrame, key: Sequence[str], at: str, since: str
) -> DataFrame:
    """Perform an :func:`as_of_join` that scales to any number of distinct timestamps per key.

    The timeline is range-partitioned, and each partition is seeded with the last version before it.
    """
    timeline = assign_range_partitions(
        _build_timeline(rows, versions, key, at, since), [*key, "_time", "_is_row"]
    )
    entry = struct(*key, "_time", "_is_row", "_version")
    last_version = max_by(entry, when(~col("_is_row"), col("_id")))
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_versions = (
        timeline.groupBy("_range")
        .agg(last(last_version, ignorenulls=True).over(preceding_ranges).alias("entry"))
        .dropna()
        .select("_range", "entry.*")
    )
    filled_df = _forward_fill_versions(
        union_all([timeline, seed_versions]), ["_range", *key]
    )
    return filled_df.select(*rows.columns, "_version.*")


def _build_timeline(
    rows: DataFrame, versions: DataFrame, key: Sequence[str], at: str, since: str
) -> DataFrame:
    version = struct(*[name for name in versions.columns if name not in key]).alias(
        "_version"
    )
    dfs = [
        rows.withColumn("_time", col(at)),
        versions.select(*key, col(since).alias("_time"), version),
    ]
    return union_all(dfs).withColumn("_is_row", col("_version").isNull())


def _forward_fill_versions(
    timeline: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_time", "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_version = last("_version", ignorenulls=True).over(window)
    return timeline.withColumn("_version", effective_version).filter("_is_row")
