"""Warehouse storage layout: a single root folder divided into zones."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ordermason.session import configure, scratch_folder
from ordermason.sources import files
from ordermason.sources.journal import JOURNAL_FOLDER, Journal
from ordermason.sources.snapshots import SnapshotTable
from ordermason.sources.tables import Table

ENVIRONMENTS = ("dev", "prod")

# Zones that hold internal job state rather than tables for downstream consumers.
_UNPUBLISHED_ZONES = ("state", "models")


class Warehouse:
    """A root folder with one subfolder and one catalog namespace per zone.

    For example, table ``fct_orders`` in zone ``marts`` is stored at ``<root>/marts/fct_orders`` and
    registered in the catalog as ``<prefix>marts.fct_orders``.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = configure(spark)
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix

    @classmethod
    def for_environment(
        cls, spark: SparkSession, root: str, environment: str = "dev"
    ) -> Self:
        """Return the ``dev`` or ``prod`` warehouse (case-insensitive). Never defaults to prod."""
        name = environment.lower()
        if name not in ENVIRONMENTS:
            raise ValueError(f"Unknown environment {environment!r}; use dev or prod.")
        return cls(spark, f"{root}/{name}", prefix=f"{name}_")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in shared scratch space to isolate a run from real tables."""
        return cls(
            spark, scratch_folder(spark), prefix=f"scratch_{uuid.uuid4().hex[:12]}_"
        )

    def folder(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def name(self, zone: str, table: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self.prefix}{zone}.{table}"

    def read(self, zone: str, table: str) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(self.name(zone, table))

    def table(self, zone: str, table: str, **layout) -> Table:
        """Return a :class:`Table`, which may not exist yet, passing ``layout`` as its keywords."""
        self._create_namespace(zone)
        return Table(
            self.spark, self.folder(zone, table), self.name(zone, table), **layout
        )

    def snapshots(self, zone: str, table: str, column: str) -> SnapshotTable:
        """Return a snapshot table partitioned by ``column``."""
        self._create_namespace(zone)
        return SnapshotTable(
            self.spark, self.folder(zone, table), self.name(zone, table), column
        )

    def publish_view(self, zone: str, view: str, query: str) -> None:
        """Create or replace a view for ``query``. It stores no data and runs on every read."""
        self._create_namespace(zone)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(zone, view)} AS {query}")

    def publish_stored_tables(self) -> None:
        """Register all stored tables, for catalogs that do not persist across sessions."""
        for path in files.glob_paths(self.spark, self.folder("*", "*", JOURNAL_FOLDER)):
            zone, table = path.split("/")[-3:-1]
            entry = Journal(self.spark, self.folder(zone, table)).latest()
            if "snapshot_column" in entry:
                self.snapshots(zone, table, entry["snapshot_column"]).publish()
            elif "base" in entry and zone not in _UNPUBLISHED_ZONES:
                self.table(zone, table).publish()

    def _create_namespace(self, zone: str) -> None:
        namespace = f"{self.prefix}{zone}"
        folder = self.folder(zone)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{folder}'"
        )
