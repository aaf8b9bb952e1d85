"""Ingest each CSV file of a daily feed exactly once, as it lands in ``drops/<feed>``.

The checkpoint tracks processed files and each sink is idempotent per batch, so a restart neither
loses nor duplicates rows. Files must not be modified after they land.
"""

import logging
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    expr,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from ordermason.functions import parsing
from ordermason.operators.ingest import RULES, STAGED_PARTITIONS, clean_feed
from ordermason.schemas import DROP_DATE_COLUMN, FEED_COLUMNS
from ordermason.session import cached, run_concurrently
from ordermason.sources import batches, csv_drops, files
from ordermason.sources.csv_drops import MALFORMED
from ordermason.sources.journal import Journal
from ordermason.sources.warehouse import Warehouse
from ordermason.streaming.job import with_trigger

log = logging.getLogger(__name__)


def start_ingest(
    warehouse: Warehouse, feed: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume ingesting ``feed``; see :func:`with_trigger` for the trigger interval.

    Cleaned rows go to ``staging/<feed>`` and malformed records to ``malformed/<feed>``. The models
    are built from raw values, so these are also archived in the input table ``inputs/raw_<feed>``.
    Their ``loaded_at`` defaults to the batch timestamp unless the drop provides its own.
    """
    drops_dir = warehouse.folder("drops", feed)
    if not files.exists(warehouse.spark, drops_dir):
        raise FileNotFoundError(f"The {feed} feed has no file in {drops_dir}.")
    writer = (
        csv_drops.stream_paths(warehouse.spark, drops_dir)
        .withColumn("batch_micros", unix_micros(current_timestamp()))
        .writeStream.foreachBatch(partial(_ingest_batch, warehouse, feed))
        .option(
            "checkpointLocation",
            warehouse.folder("state", "ingest", feed, "checkpoint"),
        )
    )
    return with_trigger(writer, trigger_interval).start()


def ingest_journal(warehouse: Warehouse, feed: str) -> Journal:
    """Return the feed's journal of cumulative ``read`` and ``written`` counts per batch."""
    return Journal(warehouse.spark, warehouse.folder("state", "ingest", feed))


def _ingest_batch(
    warehouse: Warehouse, feed: str, batch: DataFrame, number: int
) -> None:
    spark = warehouse.spark
    journal = ingest_journal(warehouse, feed)
    last_entry = journal.latest()
    if last_entry.get("batch") == number:
        return
    # Safe to collect: a batch has a bounded number of files.
    file_rows = batch.collect()
    batch_time = timestamp_micros(lit(file_rows[0].batch_micros if file_rows else 0))
    records = csv_drops.read_records(
        spark, [row.path for row in file_rows], FEED_COLUMNS[feed]
    )
    raw = records.filter(col(MALFORMED).isNull()).drop(MALFORMED)
    source_loaded_at = (
        expr(parsing.iso_time("loaded_at")) if "loaded_at" in raw.columns else lit(None)
    )
    loaded_at = coalesce(source_loaded_at, batch_time)
    cleaned = clean_feed(
        raw.withColumn(DROP_DATE_COLUMN, to_date(loaded_at)), feed, batch_time
    )

    def write_staging() -> None:
        # A drop spans only a few months, so write without repartitioning to avoid a shuffle.
        batches.add(
            cleaned, warehouse.folder("staging", feed), number, STAGED_PARTITIONS[feed]
        )

    def archive_raw() -> None:
        raw_rows = raw.select(*FEED_COLUMNS[feed], loaded_at.alias("loaded_at"))
        batches.add(raw_rows, warehouse.folder("inputs", f"raw_{feed}.parquet"), number)

    def count_and_quarantine() -> dict[str, int]:
        validated = RULES[feed].with_verdict(
            records.select(*FEED_COLUMNS[feed], MALFORMED)
        )
        is_written = col(MALFORMED).isNull() & col("is_accepted")
        count_exprs = F.count("*"), F.count(MALFORMED), count_if(is_written)
        read_count, malformed_count, written_count = validated.agg(*count_exprs).first()
        if malformed_count:
            malformed_rows = records.filter(col(MALFORMED).isNotNull()).select(
                f"{MALFORMED}.*"
            )
            path = batches.add(
                malformed_rows, warehouse.folder("malformed", feed), number
            )
            log.warning(
                "%d malformed %s records are kept in %s.", malformed_count, feed, path
            )
        return {"read": read_count, "written": written_count}

    with cached(records, up_front=False):
        # Count first to populate the cache; a concurrent write would parse the same files again.
        counts = count_and_quarantine()
        run_concurrently(spark, call, [write_staging, archive_raw])
    totals = {name: last_entry.get(name, 0) + count for name, count in counts.items()}
    journal.add(last_entry, {"batch": number, **totals})
