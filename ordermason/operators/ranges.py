"""Process sorted rows without sending an entire table or hot key to a single task.

A distributed sort splits the rows into range partitions of roughly equal size, regardless of the
data distribution. Partitions are processed independently and combined using one summary row each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from ordermason.session import materialize


def assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort ``df`` and add its partition id as ``_range`` and a sequential ``_id`` per partition.

    Spark samples the data to choose partition bounds, which can change on recomputation, so the
    result is materialized to scratch storage. Rows that tie on ``order_by`` share a partition.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must define a total order."""
    partitioned = assign_range_partitions(df, order_by)
    cumulative_count = F.sum(count("*")).over(Window.orderBy("_range"))
    offsets = partitioned.groupBy("_range").agg(
        (cumulative_count - F.max("_id")).alias("_shift")
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of data size.
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )
