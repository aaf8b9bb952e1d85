"""Incremental schema inference for CSV feeds, based on every value.

The types compatible with a value are encoded as a bitmask. A column's mask is the bitwise AND of
its values' masks, so a new file drop can be merged in without rereading earlier ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, coalesce, col, count, expr, lit, trim, when

from ordermason.functions import parsing
from ordermason.functions.frames import union_all
from ordermason.functions.numbers import coalesce_zero

# Bit flags for the inferable types, narrowest first. Anything else falls back to string.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "timestamp": 8}
_NO_POSITION = {"position": -1}


def compute_drop_folder_stats(
    files: DataFrame, header_names: DataFrame, values: DataFrame
) -> DataFrame:
    """Compute column statistics per drop folder, to be merged by :func:`infer_merged_schema`.

    Each folder also gets a row with a null ``column_name``. That row covers all the folder's files,
    and its ``value_count`` is the number of malformed lines.
    """
    file_stats = (
        values.withColumn("value", trim("value"))
        .filter(~col("value").eqNullSafe(""))
        .fillna(_NO_POSITION)
        .groupBy("file_path", "position")
        .agg(
            count("*").alias("value_count"),
            bit_and(_compatible_type_mask("value")).alias("fits"),
        )
    )
    return (
        union_all([header_names, files])
        .fillna(_NO_POSITION)
        .join(file_stats, ["file_path", "position"], "left")
        .groupBy("feed", "drop_folder", "column_name")
        .agg(
            count("*").alias("file_count"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
            coalesce_zero(F.sum("value_count")).alias("value_count"),
            bit_and("fits").alias("fits"),
        )
    )


def infer_merged_schema(folder_stats: DataFrame) -> DataFrame:
    """Return one row per feed and column, with the narrowest type compatible with all its values.

    ``state`` is ``vanished`` if the column is missing from the feed's newest file, otherwise
    ``added`` if it is missing from the oldest file, otherwise ``stable``.
    """
    feed_window = Window.partitionBy("feed")
    types = [
        when(col("fits").bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    ]
    state = (
        when(col("last_file") < F.max("last_file").over(feed_window), "vanished")
        .when(col("first_file") > F.min("first_file").over(feed_window), "added")
        .otherwise("stable")
    )
    return (
        folder_stats.groupBy("feed", "column_name")
        .agg(
            F.sum("file_count").alias("file_count"),
            F.min("first_file").alias("first_file"),
            F.max("last_file").alias("last_file"),
            F.sum("value_count").alias("value_count"),
            bit_and("fits").alias("fits"),
        )
        .select(
            "feed",
            "column_name",
            coalesce(*types, lit("string")).alias("inferred_type"),
            state.alias("state"),
            "file_count",
            "first_file",
            "last_file",
            "value_count",
        )
        .filter(col("column_name").isNotNull())
    )


def _compatible_type_mask(column: str) -> Column:
    """Return the bitmask of types compatible with each string in ``column``."""

    def parses_as(pattern: str, data_type: str) -> Column:
        return expr(parsing.cast_if_matching(column, pattern, data_type)).isNotNull()

    bigint, double, date, timestamp = _TYPE_BITS.values()
    return (
        # Fast path: most values are ids or words, whose leading letter lets us skip the regexes.
        when(col(column) >= "A", 0)
        .when(parses_as(r"[+-]?\d+", "bigint"), bigint | double)
        .when(expr(parsing.matches(column, parsing.NUMBER_PATTERN)), double)
        .when(parses_as(parsing.DATE_PATTERN, "date"), date | timestamp)
        .when(expr(parsing.plain_time(column)).isNotNull(), timestamp)
        .otherwise(0)
    )
