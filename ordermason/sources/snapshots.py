"""Catalog tables with one partition per snapshot, such as daily features or scores."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermason.sources import files, parquet_files
from ordermason.sources.journal import Journal


class SnapshotTable:
    """A catalog table partitioned by ``snapshot_column``.

    Rewriting a snapshot points its partition at the new files without affecting other partitions.
    New columns extend the schema and are null in older snapshots, whose files are never rewritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, snapshot_column: str
    ):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.snapshot_column = snapshot_column
        self._journal = Journal(spark, folder)

    def schema(self) -> StructType:
        """Return the merged schema of all writes, which is empty before the first write."""
        return StructType.fromJson(self._journal.latest().get("schema", {"fields": []}))

    def folders(self) -> dict[str, str]:
        """Map each snapshot to its folder. Rewriting a snapshot changes its folder."""
        return self._journal.latest().get("snapshots", {})

    def read(self) -> DataFrame:
        """Read all snapshots."""
        if not self._journal.latest():
            raise FileNotFoundError(f"No snapshot has been written to {self.folder}.")
        if not self.spark.catalog.tableExists(self.name):
            self.publish()
        return self.spark.table(self.name).select(*self.schema().names)

    def write(self, df: DataFrame, gather: bool = True) -> None:
        """Write the snapshots in ``df``, rejecting type changes to existing columns.

        ``gather`` rebalances the data before writing; see :func:`parquet_files.append`.
        """
        previous = self._journal.latest()
        fields = {field.name: field for field in self.schema()}
        for field in df.schema:
            if fields.setdefault(field.name, field).dataType != field.dataType:
                raise ValueError(
                    f"Column {field.name} of {self.name} cannot change its type."
                )

        folder = parquet_files.write_new_folder(
            df, self.folder, [self.snapshot_column], gather
        )
        paths = files.glob_paths(self.spark, f"{folder}/{self.snapshot_column}=*")
        new_snapshots = {path.rpartition("=")[2]: path for path in paths}
        existing_snapshots = previous.get("snapshots", {})
        entry = {
            "schema": parquet_files.schema_json(fields.values()),
            "snapshot_column": self.snapshot_column,
            "snapshots": existing_snapshots | new_snapshots,
        }
        self._journal.add(previous, entry)
        self.publish(replaced=new_snapshots.keys() & existing_snapshots.keys())

    def publish(self, replaced: Iterable[str] = ()) -> None:
        """Sync the catalog's columns and partitions with the journal."""
        schema, folders = self.schema(), self.folders()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({self.snapshot_column}) LOCATION '{self.folder}'"
        )
        catalog_columns = self.spark.table(self.name).columns
        if added := StructType(
            [field for field in schema if field.name not in catalog_columns]
        ):
            self._alter(f"ADD COLUMNS ({added.toDDL()})")
        if folders:
            clauses = [
                f"{self._partition(value)} LOCATION '{folders[value]}'"
                for value in folders
            ]
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")
        for value in replaced:
            self._alter(f"{self._partition(value)} SET LOCATION '{folders[value]}'")
        self.spark.catalog.refreshTable(self.name)

    def _partition(self, value: str) -> str:
        return f"PARTITION ({self.snapshot_column} = '{value}')"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")
