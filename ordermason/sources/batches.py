"""Append-only folders of numbered Parquet batches with exactly-once writes.

Each batch is written to a temporary path and committed by an atomic rename. Committed files are
immutable: rows from a rolled-back drop are retained for auditing and filtered out on read.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermason.schemas import BATCH_COLUMN
from ordermason.sources import files
from ordermason.sources.journal import Journal


def add(
    rows: DataFrame, folder: str, number: int, partition_by: Sequence[str] = ()
) -> str:
    """Write ``rows`` to ``folder`` as batch ``number`` unless it exists, and return its path."""
    spark = rows.sparkSession
    batch_path = f"{folder}/{BATCH_COLUMN}={number}"
    if not files.exists(spark, batch_path):
        temp_path = files.new_subfolder(f"{folder}/_drafts")
        rows.write.parquet(
            temp_path, partitionBy=list(partition_by), compression="snappy"
        )
        files.publish(spark, temp_path, batch_path)
    return batch_path


def read(
    spark: SparkSession, folder: str, numbers: Sequence[int], schema: StructType
) -> DataFrame:
    """Read the given unpartitioned batches, excluding rolled-back rows."""
    paths = [
        files.escape_glob(f"{folder}/{BATCH_COLUMN}={number}") for number in numbers
    ]
    df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    return exclude_rolled_back_rows(df, folder)


def latest_batch_number(spark: SparkSession, folder: str) -> int:
    """Return the latest batch number, or -1 if there are no batches."""
    paths = files.glob_paths(spark, f"{folder}/{BATCH_COLUMN}=*")
    return max((int(path.rpartition("=")[2]) for path in paths), default=-1)


def withdraw(spark: SparkSession, folder: str, day: date, last_batch: int) -> None:
    """Roll back the rows loaded on ``day`` in all batches up to and including ``last_batch``."""
    journal = Journal(spark, folder)
    state = journal.latest()
    journal.add(
        state, {"withdrawn": {**state.get("withdrawn", {}), str(day): last_batch}}
    )


def active_rows_predicate(
    spark: SparkSession, folder: str, loaded: str = "loaded_at"
) -> str:
    """Build a SQL predicate excluding rolled-back rows in ``folder``; empty if there are none."""
    batch_expr = f"try_cast(regexp_extract(_metadata.file_path, '/{BATCH_COLUMN}=([0-9]+)/') AS bigint)"
    return " AND ".join(
        f"(date({loaded}) != DATE '{day}' OR {batch_expr} > {last_batch})"
        for day, last_batch in Journal(spark, folder)
        .latest()
        .get("withdrawn", {})
        .items()
    )


def exclude_rolled_back_rows(
    rows: DataFrame, folder: str, loaded: str = "loaded_at"
) -> DataFrame:
    """Filter out rolled-back rows. ``rows`` must be read directly from files under ``folder``."""
    predicate = active_rows_predicate(rows.sparkSession, folder, loaded)
    return rows.filter(predicate) if predicate else rows
