"""Reader for branch office CSV files with schema drift (headers that vary between files).

Spark's CSV reader maps fields by position, which misaligns values when a file orders its columns
differently. This module reads files as lines (``file_path``, ``line_no``, ``line_text``) and joins
each line to its own file's header. Any number of layouts is handled in a single pass, and large
files are split across tasks.

Paths follow ``<feed>/<drop>/<file>``. The first non-blank line is the header, and its names are
trimmed and lowercased. Multiline fields are not supported, and empty fields are read as null. A
line is malformed if its quoting is invalid or its field count differs from the header's.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
    trim,
    url_decode,
    when,
)

from ordermason.schemas import header_to_column_name
from ordermason.session import materialize
from ordermason.sources import csv_lines, files


def read_lines(
    spark: SparkSession, root: str, drops: Sequence[str] = ("",)
) -> DataFrame:
    """Read the CSV files in ``drops`` as numbered lines, with paths relative to ``root``."""
    root = files.qualify_path(spark, root)
    folders = [f"{root}/{drop}" for drop in drops]
    text_df = spark.read.text(folders, recursiveFileLookup=True, pathGlobFilter="*.csv")
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    # Spark may format the slashes after the URI scheme differently, so strip the root by depth.
    depth = len([segment for segment in root.split("/") if segment])
    return csv_lines.number_lines(
        text_df, regexp_replace(path, f"^(?:[^/]+/+){{{depth}}}", "")
    )


def in_feeds(*feeds: str) -> Column:
    """Build a predicate that matches files in ``feeds`` and lets the scan skip all others."""
    return reduce(or_, [col("file_path").startswith(f"{feed}/") for feed in feeds])


def drop_folder() -> Column:
    """Extract the drop folder from the file path, e.g. ``orders/2024-06-24``."""
    return substring_index("file_path", "/", 2).alias("drop_folder")


class SchemaDriftReader:
    """Parses CSV files from a DataFrame of lines. Headers are materialized on construction."""

    def __init__(self, lines_df: DataFrame):
        self._lines = lines_df
        self._headers = materialize(_headers(lines_df))

    def files(self) -> DataFrame:
        """Return the ``feed``, ``drop_folder`` and ``file_path`` of every file."""
        return self._headers.select("feed", "drop_folder", "file_path")

    def header_names(self) -> DataFrame:
        """Return one row per file and ``column_name``, keeping the first of any duplicates."""
        return (
            self._headers.select(
                "*", posexplode("names").alias("position", "column_name")
            )
            .filter("position = array_position(names, column_name) - 1")
            .select("feed", "drop_folder", "file_path", "position", "column_name")
        )

    def columns(self) -> dict[str, dict[str, bool]]:
        """Map each feed's column names, oldest first, to whether its latest file contains them."""
        is_current = col("last_file") == F.max("last_file").over(
            Window.partitionBy("feed")
        )
        column_history_df = (
            self.header_names()
            .groupBy("feed", "column_name")
            .agg(
                F.min(struct("file_path", "position")).alias("first_seen"),
                F.max("file_path").alias("last_file"),
            )
            .withColumn("is_current", is_current)
        )
        columns_by_feed: dict[str, dict[str, bool]] = {}
        for row in column_history_df.orderBy("first_seen").collect():
            columns_by_feed.setdefault(row.feed, {})[row.column_name] = row.is_current
        return columns_by_feed

    def records(
        self, feed: str, column_types: Mapping[str, str], path_column: str | None = None
    ) -> DataFrame:
        """Parse the well-formed lines of ``feed`` into the given columns and types.

        Columns missing from a file are null. If set, ``path_column`` holds the source file path.
        """

        def extract_field(name: str, data_type: str) -> Column:
            text = get("fields", (array_position("names", name) - 1).cast("int"))
            return (
                nullif(text, lit(""))
                .try_cast(data_type)
                .alias(header_to_column_name(name))
            )

        path = [col("file_path").alias(path_column)] if path_column else []
        return (
            self._body()
            .filter(in_feeds(feed) & col("is_record"))
            .select(
                *path,
                *[extract_field(name, dtype) for name, dtype in column_types.items()],
            )
        )

    def values(self) -> DataFrame:
        """Explode records into one (``file_path``, ``position``, ``value``) row per field.

        A malformed line produces a single row with a null position.
        """
        fields = posexplode_outer(when(col("is_record"), col("fields")))
        return self._body().select("file_path", fields.alias("position", "value"))

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines excluded from every table, with their parse errors."""
        expected_count = array_size("names")
        parse_error = when(expected_count.isNull(), "broken_header").otherwise(
            csv_lines.get_parse_error(col("fields"), expected_count)
        )
        return (
            self._body()
            .filter(~col("is_record"))
            .select(
                "feed",
                "file_path",
                "line_no",
                parse_error.alias("problem"),
                "line_text",
            )
        )

    def _body(self) -> DataFrame:
        """Return the non-blank lines after the header, split into ``fields``."""
        is_record = (array_size("fields") == array_size("names")).eqNullSafe(True)
        return (
            self._lines.filter(trim("line_text") != "")
            .withColumn("fields", _split_fields(col("line_text")))
            .join(self._headers, "file_path")
            .filter(col("line_no") > col("header_no"))
            .withColumn("is_record", is_record)
        )


def _headers(lines_df: DataFrame) -> DataFrame:
    non_blank_line_no = when(trim("line_text") != "", col("line_no"))
    header = min_by("line_text", non_blank_line_no)
    names = transform(_split_fields(header), lambda name: lower(trim(name)))
    return lines_df.groupBy("file_path").agg(
        substring_index("file_path", "/", 1).alias("feed"),
        drop_folder(),
        F.min(non_blank_line_no).alias("header_no"),
        names.alias("names"),
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is invalid."""
    return transform(csv_lines.split_raw_fields(line), csv_lines.unquoted)
