"""Daily ingestion: load new CSV drops from the three feeds into typed files in the staging zone."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordermason.operators.ingest import clean_feed
from ordermason.schemas import BATCH_COLUMN, DROP_DATE_COLUMN, FEED_COLUMNS, FEEDS
from ordermason.session import run_concurrently
from ordermason.sources import batches, parquet_files
from ordermason.sources.csv_drops import MALFORMED_SCHEMA
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse
from ordermason.streaming.ingest import ingest_journal, start_ingest

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestCounts:
    """Row counts for one feed's ingestion run, plus the total now in its staging folder."""

    feed: str
    rows_read: int
    rows_written: int
    rows_dropped: int
    rows_staged: int


def ingest_feed(warehouse: Warehouse, feed: str) -> tuple[int, int]:
    """Stage unprocessed files and return the number of records read and rows written.

    Records that were not written were either malformed (see :func:`read_malformed_records`) or
    dropped by the cleaning rules.
    """
    journal = ingest_journal(warehouse, feed)
    before = journal.latest()
    start_ingest(warehouse, feed).awaitTermination()
    after = journal.latest()
    rows_read, rows_written = (
        after.get(name, 0) - before.get(name, 0) for name in ("read", "written")
    )
    log.info("Staged %d of %d new %s rows.", rows_written, rows_read, feed)
    return rows_read, rows_written


def ingest_feeds(
    warehouse: Warehouse, feeds: Sequence[str] = FEEDS
) -> list[IngestCounts]:
    """Run :func:`ingest_feed` for all feeds concurrently and return their row counts.

    Progress is tracked per feed, so an interrupted run resumes where each feed left off.
    """

    def ingest_and_count(feed: str) -> IngestCounts:
        rows_read, rows_written = ingest_feed(warehouse, feed)
        rows_staged = staged(warehouse, feed, find_extras=False).count()
        return IngestCounts(
            feed, rows_read, rows_written, rows_read - rows_written, rows_staged
        )

    return list(run_concurrently(warehouse.spark, ingest_and_count, feeds).values())


def staged(
    warehouse: Warehouse, feed: str, zone: str = "staging", find_extras: bool = True
) -> DataFrame:
    """Read all staged rows of ``feed``, including all pass-through columns if ``find_extras``."""
    empty_df = warehouse.spark.range(0).selectExpr(
        *[f"string(NULL) AS {name}" for name in FEED_COLUMNS[feed]]
    )
    folder = warehouse.folder(zone, feed)
    schema = clean_feed(empty_df, feed).schema
    schema = StructType(list(schema)).add(DROP_DATE_COLUMN, "date")
    staged_df = parquet_files.read_with_schema_evolution(
        warehouse.spark, folder, schema, find_extras
    )
    active_df = batches.exclude_rolled_back_rows(staged_df, folder, DROP_DATE_COLUMN)
    return active_df.drop(BATCH_COLUMN, DROP_DATE_COLUMN)


def read_malformed_records(warehouse: Warehouse, feed: str) -> DataFrame:
    """Return the ``file_path``, ``problem`` and raw ``record`` text of each malformed record."""
    folder = warehouse.folder("malformed", feed)
    schema = StructType.fromDDL(MALFORMED_SCHEMA)
    return parquet_files.read_with_schema_evolution(
        warehouse.spark, folder, schema, find_extras=False
    )


def ingested_inputs(warehouse: Warehouse) -> Inputs:
    """Return the input tables that ingestion appends raw values to."""
    return Inputs(warehouse.spark, warehouse.folder("inputs"))
