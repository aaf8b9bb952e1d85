"""Readers for the jobs' raw and staged input tables."""

from collections.abc import Sequence
from copy import copy
from datetime import date, datetime
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from ordermason.operators import marts, staging
from ordermason.operators.keys import join_skewed
from ordermason.schemas import FEEDS, INPUT_SCHEMAS
from ordermason.session import configure, materialize
from ordermason.sources import batches, files


class Inputs:
    """Reads input tables from ``folder``, each a Parquet file or folder named ``<table>.parquet``.

    Set ``loaded_before`` for a point-in-time view of the raw feeds.
    """

    def __init__(
        self, spark: SparkSession, folder: str, loaded_before: datetime | None = None
    ):
        self.spark = configure(spark)
        self.folder = files.qualify_path(spark, str(folder))
        self.loaded_before = loaded_before
        self._cleaned_orders: DataFrame | None = None

    def as_loaded_before(self, cutoff: datetime | None) -> Self:
        """Return a copy with ``loaded_before`` set to ``cutoff``."""
        inputs = copy(self)
        inputs.loaded_before = cutoff
        return inputs

    def with_orders_cleaned(self) -> Self:
        """Return a copy that parses the orders delivered so far once, for reuse across jobs.

        They are materialized in scratch space, with each file sorted by the feature grouping key.
        """
        inputs = copy(self)
        orders_df = self.as_loaded_before(None).orders(keep=["loaded_at"])
        inputs._cleaned_orders = materialize(
            orders_df.sortWithinPartitions("contractor_id")
        )
        return inputs

    def path(self, table: str) -> str:
        """Return the path of ``table``."""
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether ``table`` exists in the input folder."""
        return files.exists(self.spark, self.path(table))

    def files(self, table: str) -> list[str]:
        """Return the file URIs of ``table``."""
        return self.table(table).inputFiles()

    def table(self, table: str, only_files: Sequence[str] = ()) -> DataFrame:
        """Read ``table``, or a subset of its :meth:`files`, uncleaned, with its declared schema."""
        paths = [files.escape_glob(unquote(uri)) for uri in only_files] or [
            self.path(table)
        ]
        reader = self.spark.read.schema(INPUT_SCHEMAS[table])
        return self._visible(table, reader.parquet(*paths, recursiveFileLookup=True))

    def stream(self, table: str, files_per_batch: int | None = 1000) -> DataFrame:
        """Read ``table`` as a file stream, oldest files first."""
        path = self.path(table)
        if files.is_file(self.spark, path):
            # The file source only accepts a single file as a glob. Don't glob a folder, as that
            # would also read files that another stream has not finished writing.
            path = self.path(f"{{{table}}}")
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        if files_per_batch:
            reader = reader.options(maxFilesPerTrigger=files_per_batch)
        reader = reader.options(maxFileAge=files.ANY_AGE, recursiveFileLookup=True)
        return self._visible(table, reader.parquet(path))

    def raw_feeds(self) -> dict[str, DataFrame]:
        """Return the raw tables, keyed by feed."""
        return {feed: self.table(f"raw_{feed}") for feed in FEEDS}

    def orders(self, keep: Sequence[str] = (), dated: bool = True) -> DataFrame:
        """Return staged orders plus the raw columns in ``keep``; see :func:`staging.stg_orders`."""
        if self._cleaned_orders is not None and dated and not keep:
            return self._loaded(self._cleaned_orders).drop("loaded_at")
        return staging.stg_orders(self.table("raw_orders"), keep, dated)

    def items(
        self, keep: Sequence[str] = (), order_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return staged order items plus raw ``keep`` columns, filtered to ``order_ids`` if set."""
        return staging.stg_order_items(
            filter_by_order_ids(self.table("raw_order_items"), order_ids), keep
        )

    def contractors(self, as_of: date) -> DataFrame:
        """Return the staged contractors, including duplicate IDs."""
        return staging.stg_contractors(self.table("raw_contractors"), as_of)

    def current_contractors(self) -> DataFrame:
        """Return one staged row per contractor."""
        return staging.current_contractors(self.table("raw_contractors"))

    def fact(self, dated: bool = True) -> DataFrame:
        """Compute the orders fact table on the fly."""
        return marts.fct_orders(self.orders(dated=dated), self.items())

    def staging_models(self, as_of: date, dated: bool = True) -> dict[str, DataFrame]:
        """Return the three staging models, keyed by name."""
        return {
            "stg_orders": self.orders(dated=dated),
            "stg_contractors": self.contractors(as_of),
            "stg_order_items": self.items(),
        }

    def models(self, as_of: date, dated: bool = True) -> dict[str, DataFrame]:
        """Compute the three staging models and three marts on the fly, keyed by name."""
        staged = self.staging_models(as_of, dated)
        orders_df, contractors_df, items_df = staged.values()
        return staged | {
            "fct_orders": marts.fct_orders(orders_df, items_df),
            "dim_contractors": marts.dim_contractors(contractors_df, orders_df, as_of),
            "mart_contractor_metrics": marts.contractor_metrics(
                contractors_df, orders_df, as_of
            ),
        }

    def _visible(self, table: str, df: DataFrame) -> DataFrame:
        if not table.startswith("raw_"):
            return df
        return self._loaded(batches.exclude_rolled_back_rows(df, self.path(table)))

    def _loaded(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(col("loaded_at") < self.loaded_before)
            if self.loaded_before
            else df
        )


def filter_by_order_ids(df: DataFrame, order_ids: DataFrame | None) -> DataFrame:
    """Filter raw rows to ``order_ids`` before cleaning, to avoid parsing unneeded rows."""
    if order_ids is None:
        return df
    return join_skewed(
        df, order_ids, trim(df["order_id"]) == order_ids["order_id"], "left_semi"
    )
