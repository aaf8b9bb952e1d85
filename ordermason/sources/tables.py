"""Atomic overwrites and upserts for plain Parquet tables.

Parquet has no ``MERGE``, and overwriting a folder in place loses data if the job fails midway. Each
write therefore goes to a new folder and is then committed by a journal entry listing the table's
folders. Readers always see a consistent version, and a failed run is safe to retry. Upserts are
merge-on-read: only the incoming rows are written, and reads drop superseded rows with an anti-join.
"""

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from ordermason.functions.frames import quoted
from ordermason.operators.keys import join_skewed
from ordermason.sources import files, parquet_files
from ordermason.sources.journal import Journal

# Compact the upsert folders into one when their count exceeds this limit.
MAX_UPSERT_FOLDERS = 32
# Compaction rewrites the whole table instead if the upserts exceed this fraction of the base size.
REWRITE_SHARE = 0.1

_IS_LIVE = "_deleted IS NOT TRUE"


class Table:
    """A Parquet table that supports full overwrites and, if it has a ``key``, upserts.

    Keys need not be unique; an upsert replaces all rows for a key. If ``name`` is set, the table is
    also registered in the catalog, excluding its ``internal`` metadata columns.

    Only writers need to specify the layout. Each journal entry stores it along with the ``schema``,
    the ``base`` folder, the folders of later ``upserts``, the last ``written`` folder, the ID of
    the micro-batch that wrote it, and writer metadata (``notes``).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str | None = None,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        internal: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.key = key
        self.partition_by = partition_by
        self.internal = internal
        self._journal = Journal(spark, folder)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._journal.latest())

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._journal.latest().get("number", 0)

    def notes(self) -> dict:
        """Return the writer metadata committed with the data, such as load progress."""
        return self._journal.latest().get("notes", {})

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the latest commit came from the given micro-batch."""
        return (
            batch_id is not None and self._journal.latest().get("batch_id") == batch_id
        )

    def read(
        self,
        matching: DataFrame | None = None,
        before_batch: int | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read the table, optionally semi-joined to ``matching`` on all of ``matching``'s columns.

        Set ``before_batch`` to read the table as it was before that micro-batch committed, so a
        batch replayed after a restart sees the same data. Set ``version`` to read the table as of
        that :meth:`version`.
        """
        if self.has_batch(before_batch):
            version = self.version() - 1
        state = (
            self._journal.latest() if version is None else self._journal.entry(version)
        )
        if not state:
            raise FileNotFoundError(f"No table has been written to {self.folder}.")
        return self._rows(state, matching)

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        previous = self._journal.latest()
        return self._rows(self._commit(previous, self._write_base(df), notes or {}))

    def merge(self, df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Upsert by rewriting the table (copy-on-write). Preferred if ``df`` updates much of it."""
        if not self.exists():
            return self.replace(df, notes)
        keys = df.select(*self.key).distinct().alias("new")
        unchanged_df = (
            self.read()
            .alias("old")
            .join(keys, expr(_merge_condition(self.key)), "left_anti")
        )
        return self.replace(
            unchanged_df.unionByName(df), {**self.notes(), **(notes or {})}
        )

    def upsert(
        self,
        df: DataFrame,
        deleted: Column | None = None,
        batch_id: int | None = None,
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Replace the stored rows for each key in ``df``, writing only ``df`` (merge-on-read).

        Rows matching ``deleted`` are tombstones that only delete their key. A micro-batch whose
        ``batch_id`` is already committed is skipped. Either way, return the new rows as stored.
        """
        if not self.key:
            raise ValueError(f"The table in {self.folder} has no key to upsert by.")
        state = self._journal.latest()
        notes = {**state.get("notes", {}), **(notes or {})}
        is_deleted = lit(False) if deleted is None else deleted.eqNullSafe(True)
        if self.has_batch(batch_id):
            self.publish()
        elif state:
            state = self._commit(
                state, self._write_upsert(state, df, is_deleted), notes, batch_id
            )
        else:
            state = self._commit(
                state, self._write_base(df.filter(~is_deleted)), notes, batch_id
            )
        return (
            self._scan(state, [state["written"]])
            .filter(_IS_LIVE)
            .drop("_write", "_deleted")
        )

    def adopt(self, candidate: "Table") -> None:
        """Publish a table that was built and validated elsewhere, without copying its files."""
        self._commit(self._journal.latest(), candidate._journal.latest(), notes={})

    def publish(self) -> None:
        """Register the table in the catalog. Writes also do this, but not all catalogs persist."""
        if self.name:
            query = self._view_sql(self._journal.latest())
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def _write_folder(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        return parquet_files.write_new_folder(df, self.folder, partition_by)

    def _write_base(self, df: DataFrame) -> dict:
        folder = self._write_folder(df, self.partition_by)
        schema = parquet_files.schema_json(df.schema)
        return {"schema": schema, "base": folder, "upserts": [], "written": folder}

    def _write_upsert(self, state: dict, df: DataFrame, is_deleted: Column) -> dict:
        write_id = state.get("last_write", state["number"]) + 1
        upsert_df = df.withColumns({"_write": lit(write_id), "_deleted": is_deleted})
        folder = self._write_folder(upsert_df.to(self._file_schema(state)))
        state = {
            **state,
            "upserts": [*state["upserts"], folder],
            "last_write": write_id,
        }
        if len(state["upserts"]) > MAX_UPSERT_FOLDERS:
            state |= self._compact(state)
        return {**state, "written": folder}

    def _compact(self, state: dict) -> dict:
        upsert_bytes = sum(
            files.size(self.spark, folder) for folder in state["upserts"]
        )
        if upsert_bytes > REWRITE_SHARE * files.size(self.spark, state["base"]):
            return self._write_base(self._rows(state))
        upserts_df = self._scan(state, state["upserts"])
        return {"upserts": [self._write_folder(upserts_df)]}

    def _commit(
        self, previous: dict, written: dict, notes: Mapping, batch_id: int | None = None
    ) -> dict:
        meta = {
            "key": self.key,
            "internal": self.internal,
            "batch_id": batch_id,
            "notes": notes,
        }
        state = self._journal.add(previous, written | meta)
        self.publish()
        return state

    def _file_schema(self, state: dict) -> StructType:
        return (
            StructType.fromJson(state["schema"])
            .add("_write", "long")
            .add("_deleted", "boolean")
        )

    def _scan(self, state: dict, folders: Sequence[str]) -> DataFrame:
        return parquet_files.read(self.spark, folders, self._file_schema(state))

    def _rows(self, state: dict, matching: DataFrame | None = None) -> DataFrame:
        df = self._scan(state, [state["base"]]).withColumn("_write", lit(0))
        if state["upserts"]:
            upserts_df = self._scan(state, state["upserts"])
            df = df.union(upserts_df.filter(_IS_LIVE))
        if matching is not None:
            df = join_skewed(df, matching, matching.columns, "left_semi").select(
                *df.columns
            )
        if state["upserts"]:
            latest_df = upserts_df.groupBy(*state["key"]).agg(
                F.max("_write").alias("_write")
            )
            is_superseded = expr(
                f"{_merge_condition(state['key'])} AND old._write < new._write"
            )
            df = df.alias("old").join(
                latest_df.alias("new"), is_superseded, "left_anti"
            )
        return df.drop("_write", "_deleted")

    def _view_sql(self, state: dict) -> str:
        """Build the SQL equivalent of :meth:`_rows` for readers that query the table by name."""
        types = {
            quoted(field.name): field.dataType.simpleString()
            for field in StructType.fromJson(state["schema"])
            if field.name not in state["internal"]
        }
        columns = ", ".join(
            f"CAST(old.{name} AS {types[name]}) AS {name}" for name in types
        )
        base_query = f"SELECT {columns} FROM parquet.{quoted(state['base'])} old"
        if not state["upserts"]:
            return base_query
        upserts = f"parquet.{quoted(_as_glob(state['upserts']))}"
        key = ", ".join(state["key"])
        join_condition = _merge_condition(state["key"])
        return f"""
            WITH new AS (SELECT {key}, max(_write) AS _write FROM {upserts} GROUP BY {key})
            {base_query} ANTI JOIN new ON {join_condition}
            UNION ALL
            SELECT {columns} FROM {upserts} old
            SEMI JOIN new ON {join_condition} AND old._write = new._write
            WHERE {_IS_LIVE}
        """


def _merge_condition(key: Sequence[str]) -> str:
    return " AND ".join(f"old.{name} <=> new.{name}" for name in key)


def _as_glob(folders: Sequence[str]) -> str:
    parent = posixpath.commonprefix(folders).rpartition("/")[0]
    names = ",".join(folder.removeprefix(f"{parent}/") for folder in folders)
    return f"{parent}/{{{names}}}"
