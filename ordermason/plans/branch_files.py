"""Jobs for branch office CSV files with schema drift (added, removed or reordered columns).

The jobs take a DataFrame of lines, as read by :func:`ordermason.sources.drifting_csv.read_lines`.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    when,
)

from ordermason.functions.frames import quoted, union_labelled
from ordermason.operators.column_types import (
    compute_drop_folder_stats,
    infer_merged_schema,
)
from ordermason.operators.ingest import (
    STAGED_PARTITIONS,
    clean_feed,
    staged_column_name,
)
from ordermason.operators.keys import join_skewed
from ordermason.plans.ingest import staged
from ordermason.schemas import FEED_COLUMNS, FEEDS, header_to_column_name
from ordermason.session import materialize, run_concurrently
from ordermason.sources import files, parquet_files
from ordermason.sources.drifting_csv import (
    SchemaDriftReader,
    drop_folder,
    in_feeds,
    read_lines,
)
from ordermason.sources.tables import Table
from ordermason.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BRANCH_ZONE = "branch_staging"
_SOURCE = "_source_file"


def crawl(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Crawl new drop folders and update each feed's merged schema in ``raw.feed_columns``.

    New columns are added and types are widened as needed. Columns that are no longer delivered
    are retained and logged.
    """
    crawled_table = _crawled_drops_table(warehouse)
    if crawled_table.exists():
        crawled_drops = crawled_table.read().select("drop_folder").distinct()
        lines = join_skewed(
            lines.select("*", drop_folder()),
            crawled_drops,
            ["drop_folder"],
            "left_anti",
        )
    crawled_table.upsert(_compute_drop_statistics(SchemaDriftReader(lines)))
    catalog = warehouse.table("raw", "feed_columns").replace(
        infer_merged_schema(crawled_table.read())
    )
    for column in catalog.filter(col("state") == "vanished").toLocalIterator():
        _log_missing_column(column.feed, column.column_name)
    return catalog


def crawl_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Run :func:`crawl` on the files under ``folder`` without reading already crawled drops."""
    crawled_table = _crawled_drops_table(warehouse)
    paths = files.glob_paths(warehouse.spark, f"{folder}/*/*")
    drops = {"/".join(path.split("/")[-2:]) for path in paths}
    if crawled_table.exists():
        # Safe to collect: there is only one drop per feed per day.
        drops -= {
            drop
            for (drop,) in crawled_table.read()
            .select("drop_folder")
            .distinct()
            .collect()
        }
    if not drops:
        return warehouse.table("raw", "feed_columns").read()
    return crawl(warehouse, read_lines(warehouse.spark, folder, sorted(drops)))


def read_cataloged(warehouse: Warehouse, lines: DataFrame, feed: str) -> DataFrame:
    """Read the records of ``feed`` using the merged schema stored by previous crawls."""
    catalog = warehouse.table("raw", "feed_columns").read().filter(col("feed") == feed)
    return SchemaDriftReader(lines.filter(in_feeds(feed))).records(
        feed, _column_types(catalog)[feed]
    )


def load_raw_tables(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite ``raw.<feed>`` for all three feeds with uncleaned records, using inferred types.

    Returns the file, column, row and malformed line counts per feed. If any feed has no files,
    no table is overwritten.
    """
    reader = SchemaDriftReader(lines.filter(in_feeds(*FEEDS)))
    statistics = materialize(_compute_drop_statistics(reader))
    types = _column_types(infer_merged_schema(statistics))
    if missing_feeds := [feed for feed in FEEDS if feed not in types]:
        raise FileNotFoundError(
            f"No CSV file with a header was found for: {', '.join(missing_feeds)}."
        )

    def load_feed(feed: str) -> DataFrame:
        expected_columns = {
            name: types[feed][name]
            for name in FEED_COLUMNS[feed]
            if name in types[feed]
        }
        raw_df = reader.records(feed, expected_columns | types[feed])
        return (
            warehouse.table("raw", feed)
            .replace(raw_df)
            .agg(count("*").alias("row_count"))
        )

    row_counts = union_labelled(
        "feed", run_concurrently(warehouse.spark, load_feed, FEEDS)
    )
    is_drop_summary = col("column_name").isNull()
    return (
        statistics.groupBy("feed")
        .agg(
            F.sum(when(is_drop_summary, col("file_count"))).alias("file_count"),
            count_distinct("column_name").cast("int").alias("column_count"),
            F.sum(when(is_drop_summary, col("value_count"))).alias("malformed_count"),
        )
        .join(row_counts, "feed")
        .select("feed", "file_count", "column_count", "row_count", "malformed_count")
    )


def combine_files(warehouse: Warehouse, lines: DataFrame, feed: str) -> DataFrame:
    """Write the records of ``feed`` to ``raw.branch_<feed>`` as strings, with their ``file_path``.

    The table has the union of all files' columns. Columns missing from the latest file are logged.
    """
    reader = SchemaDriftReader(lines.filter(in_feeds(feed)))
    columns = reader.columns().get(feed, {})
    for name, in_latest_file in columns.items():
        if not in_latest_file:
            _log_missing_column(feed, name)
    raw_df = _read_string_records(reader, feed, columns)
    raw_df = raw_df.withColumnsRenamed(
        {"file_path": "source_file_path", _SOURCE: "file_path"}
    )
    return warehouse.table("raw", f"branch_{feed}").replace(raw_df)


def ingest_drifting_feeds(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Clean the files that are not yet staged and append them to ``branch_staging/<feed>``.

    Returns each feed's staged row count and the non-null count of every column in its headers.
    """
    reader = SchemaDriftReader(lines.filter(in_feeds(*FEEDS)))
    columns_by_feed = reader.columns()

    def stage_feed(feed: str) -> DataFrame:
        source_columns = list(columns_by_feed.get(feed, {}))
        raw_df = _read_string_records(reader, feed, source_columns)
        staged_df = staged(warehouse, feed, BRANCH_ZONE)
        if _SOURCE in staged_df.columns:
            raw_df = join_skewed(
                raw_df, staged_df.select(_SOURCE).distinct(), [_SOURCE], "left_anti"
            )
        folder = warehouse.folder(BRANCH_ZONE, feed)
        parquet_files.append(clean_feed(raw_df, feed), folder, STAGED_PARTITIONS[feed])
        return _fill_rates(staged(warehouse, feed, BRANCH_ZONE), feed, source_columns)

    return union_labelled("feed", run_concurrently(warehouse.spark, stage_feed, FEEDS))


def _compute_drop_statistics(drops: SchemaDriftReader) -> DataFrame:
    return compute_drop_folder_stats(
        drops.files(), drops.header_names(), drops.values()
    )


def _read_string_records(
    drops: SchemaDriftReader, feed: str, source_columns: Iterable[str]
) -> DataFrame:
    """Read the feed's expected columns and ``source_columns`` as strings, with the source file."""
    return drops.records(
        feed, dict.fromkeys([*FEED_COLUMNS[feed], *source_columns], "string"), _SOURCE
    )


def _fill_rates(df: DataFrame, feed: str, source_columns: list[str]) -> DataFrame:
    staged_columns = [
        staged_column_name(feed, header_to_column_name(name)) for name in source_columns
    ]
    counts = [
        count(quoted(name) if name in df.columns else lit(None))
        for name in staged_columns
    ]
    counts_by_column = map_from_arrays(lit(source_columns), array(*counts)).cast(
        "map<string, bigint>"
    )
    return (
        df.agg(count("*").alias("staged_rows"), counts_by_column.alias("filled"))
        .select("staged_rows", explode("filled").alias("column_name", "filled_rows"))
        .select(
            "column_name",
            "staged_rows",
            "filled_rows",
            (~col("column_name").isin(*FEED_COLUMNS[feed])).alias("passed_through"),
        )
    )


def _crawled_drops_table(warehouse: Warehouse) -> Table:
    return Table(
        warehouse.spark, warehouse.folder("state", "crawled_drops"), key=["drop_folder"]
    )


def _column_types(catalog: DataFrame) -> dict[str, dict[str, str]]:
    types: dict[str, dict[str, str]] = {}
    for column in catalog.orderBy("first_file", "column_name").collect():
        types.setdefault(column.feed, {})[column.column_name] = column.inferred_type
    return types


def _log_missing_column(feed: str, column: str) -> None:
    log.warning(
        "The newest %s file no longer has the column %s; it is kept.", feed, column
    )
