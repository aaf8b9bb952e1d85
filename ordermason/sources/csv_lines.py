"""CSV line numbering and field parsing. Fields may be double-quoted, with inner quotes doubled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from ordermason.operators.keys import join_skewed
from ordermason.session import materialize

QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|[^",]*+)'


def number_lines(text_df: DataFrame, path: Column) -> DataFrame:
    """Return the ``file_path``, ``line_no`` and ``line_text`` of each row in a text source.

    A task sees only its own file split, so line numbers are offset by the line count of preceding
    splits. The lines are materialized because a second read could split the files differently.
    """
    lines = materialize(
        text_df.select(
            path.alias("file_path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("id"),
            col("value").alias("line_text"),
        )
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets = lines.groupBy("file_path", "block").agg(
        (running_count - F.max("id")).alias("shift")
    )
    return join_skewed(lines, offsets, ["file_path", "block"], "inner").select(
        "file_path", (col("id") + col("shift")).alias("line_no"), "line_text"
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is invalid."""
    has_valid_quotes = record.rlike(rf"^{FIELD}(?:,{FIELD})*+\z")
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({FIELD}),"))
    return when(~record.contains('"'), split(record, ",")).when(
        has_valid_quotes, quoted_fields
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field returned by :func:`split_raw_fields`."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def get_parse_error(fields: Column, expected_count: Column | int) -> Column:
    """Return an error code for invalid quoting or a field count mismatch, or null if valid."""
    return (
        when(fields.isNull(), "broken_quoting")
        .when(array_size(fields) < expected_count, "too_few_fields")
        .when(array_size(fields) > expected_count, "too_many_fields")
    )
