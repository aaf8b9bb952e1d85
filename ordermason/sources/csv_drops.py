"""Reader for the daily CSV feeds that either parses each record or flags it as malformed.

Spark's CSV reader silently truncates records with extra fields. It also either splits records at
quoted newlines or, in multiline mode, reads each file in one task, where an unclosed quote consumes
the rest of the file. This module reads files as splittable text and parses each with its own
header. Only files containing a line with an odd number of quotes are shuffled, to reassemble their
multiline records.
"""

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lead,
    left,
    length,
    lit,
    octet_length,
    replace,
    row_number,
    sort_array,
    struct,
    trim,
    when,
)

from ordermason.functions.frames import union_all
from ordermason.schemas import header_to_column_name
from ordermason.session import run_concurrently
from ordermason.sources import csv_lines, files
from ordermason.sources.csv_lines import FIELD, QUOTED_TEXT

# Column holding the error details of a malformed record; null for valid records.
MALFORMED = "_malformed"
MALFORMED_SCHEMA = "file_path string, problem string, record string"

_FILE_PATH = "_metadata.file_path"
_FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"
_OPENS_QUOTE = rf'^(?:{FIELD},)*+"{QUOTED_TEXT}\z'
_CLOSES_QUOTE = rf'^{QUOTED_TEXT}"(?:,{FIELD})*+\r?\z'


def stream_paths(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``path`` of each new file under ``folder`` without opening the files."""
    return (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING)
        .options(recursiveFileLookup=True, maxFileAge=files.ANY_AGE)
        .load(folder, maxFilesPerTrigger=files_per_batch)
        .select("path")
    )


def read_records(
    spark: SparkSession, paths: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Read CSV records into one string column per lowercased header name, plus ``MALFORMED``.

    Empty fields become null, while ``""`` becomes an empty string. Blank lines and repeated headers
    are skipped. A record is malformed if its quoting is invalid, its field count differs from the
    header's, or the header lacks any of ``required_cols``. A bad quote affects only its own line.
    """
    if not paths:
        empty_df = spark.range(0).selectExpr("'' AS file_path", "'' AS line_text")
        return _parse_with_header(empty_df, ",".join(required_cols), required_cols)
    paths_by_header = defaultdict(list)
    for path, header in run_concurrently(
        spark, partial(files.first_line, spark), paths
    ).items():
        paths_by_header[header].append(path)
    odd_quote_lines = _text(spark, paths).filter(_has_odd_quotes(col("value")))
    odd_quote_paths = [
        path for (path,) in odd_quote_lines.select(_FILE_PATH).distinct().collect()
    ]

    def read_header_group(header: str) -> DataFrame:
        text_df = _text(spark, paths_by_header[header])
        needs_merge = col(_FILE_PATH).isin(odd_quote_paths)
        records = text_df.filter(~needs_merge).select(
            _FILE_PATH, col("value").alias("line_text")
        )
        if odd_quote_paths:
            lines = csv_lines.number_lines(text_df.filter(needs_merge), col(_FILE_PATH))
            records = records.union(
                _merge_multiline_records(lines, len(_parse_header(header)))
            )
        return _parse_with_header(records, header, required_cols)

    return union_all(map(read_header_group, paths_by_header))


def _parse_with_header(
    df: DataFrame, header: str, required_cols: Sequence[str]
) -> DataFrame:
    header_cols = _parse_header(header)
    fields = col("fields")
    has_required_cols = set(required_cols) <= set(header_cols)
    error = (
        csv_lines.get_parse_error(fields, len(header_cols))
        if has_required_cols
        else lit("missing_columns")
    )

    def extract_field(name: str) -> Column:
        field = get(fields, header_cols.index(name)) if name in header_cols else lit("")
        return when(field != "", csv_lines.unquoted(field)).alias(name)

    record = _strip_carriage_return(col("line_text"))
    error_details = struct("file_path", error.alias("problem"), "record")
    return (
        df.filter((trim(record) != "") & (record != header))
        .withColumns({"record": record, "fields": csv_lines.split_raw_fields(record)})
        .select(
            *map(
                extract_field,
                dict.fromkeys(header_cols if has_required_cols else required_cols),
            ),
            when(error.isNotNull(), error_details).alias(MALFORMED),
        )
    )


def _merge_multiline_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Merge the lines spanned by a quoted field into one row if they form a valid record."""
    line = col("line_text")
    window = Window.partitionBy("file_path").orderBy("line_no")
    pairs_with_next = line.rlike(_OPENS_QUOTE) & lead(
        line.rlike(_CLOSES_QUOTE), 1, False
    ).over(window)
    # A line that closes one record cannot open the next, so keep every other consecutive pair.
    last_unpaired_pos = F.max(when(~col("fits_next"), col("place")).otherwise(0)).over(
        window
    )
    spans = (
        lines.filter(_has_odd_quotes(line))
        .withColumn("fits_next", pairs_with_next)
        .withColumn("last_no", lead("line_no").over(window))
        .withColumn("place", row_number().over(window))
        .withColumn("opens", (col("place") - last_unpaired_pos) % 2 == 1)
        .filter("opens")
        .selectExpr(
            "file_path",
            "line_no AS first_no",
            "explode(sequence(line_no, last_no)) AS no",
        )
    )
    merged_text = array_join("lines", "\n")
    is_valid = (
        array_size(csv_lines.split_raw_fields(_strip_carriage_return(merged_text)))
        == num_fields
    )
    records = when(is_valid, array(merged_text)).otherwise(col("lines"))
    return (
        lines.join(
            spans.withColumnRenamed("no", "line_no"), ["file_path", "line_no"], "left"
        )
        .groupBy("file_path", coalesce("first_no", "line_no"))
        .agg(
            sort_array(collect_list(struct("line_no", line)))["line_text"].alias(
                "lines"
            )
        )
        .select("file_path", explode(records))
    )


def _text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text([files.escape_glob(path) for path in paths], lineSep="\n")


def _parse_header(header: str) -> list[str]:
    return [
        header_to_column_name(name.strip(" ").lower())
        for name in next(csv.reader([header]))
    ]


def _has_odd_quotes(line: Column) -> Column:
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return line.contains('"') & (quote_count % 2 == 1)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
