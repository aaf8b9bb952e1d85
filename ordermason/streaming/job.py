"""Base class and helpers for streaming jobs: checkpoints, state tables and triggers."""

import hashlib
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermason.operators.keys import add_to_totals
from ordermason.sources.buckets import BucketedTable
from ordermason.sources.inputs import Inputs
from ordermason.sources.tables import Table
from ordermason.sources.warehouse import Warehouse


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Trigger at the interval ``every`` (e.g. ``"1 minute"``), or use ``availableNow`` if unset."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def read_state_before_batch(state: Table, df: DataFrame, batch_id: int) -> DataFrame:
    """Read ``state`` as it was before ``batch_id``, limited to the keys and columns of ``df``."""
    try:
        return state.read(df.select(*state.key).distinct(), batch_id).select(
            *df.columns
        )
    except FileNotFoundError:
        return df.limit(0)


class StreamJob(ABC):
    """Maintains one table in the ``live`` zone from a stream of input files.

    On restart, Spark replays the batch that was in progress. Every write therefore carries its
    batch id, and a table commits each id only once, so nothing is lost or double-counted.
    """

    name: str
    key: tuple[str, ...]

    def __init__(self, warehouse: Warehouse, inputs: Inputs):
        self.warehouse = warehouse
        self.inputs = inputs
        self.table = warehouse.table("live", self.name, key=self.key)
        self._tables = [self.table]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the job; see :func:`with_trigger` for ``every``."""
        self.prepare()
        writer = (
            self.stream()
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                self.warehouse.folder("state", self.name, "checkpoint"),
            )
            .foreachBatch(self._take_batch)
        )
        return with_trigger(writer, every).start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the output table."""
        self.start().awaitTermination()
        return self.table.read()

    def prepare(self) -> None:
        """Create any missing tables that are required before the first batch."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output table."""
        self.table.upsert(batch, batch_id=batch_id)

    def state(self, name: str, *key: str) -> Table:
        """Register and return a job-private state table, looked up by its first ``key`` column."""
        folder = self.warehouse.folder("state", self.name, name)
        table = BucketedTable(self.warehouse.spark, folder, key=key)
        self._tables.append(table)
        return table

    def contractors(self) -> Table:
        """Return a table with one row per known contractor, rebuilt only when new files arrive."""
        folder = self.warehouse.folder("state", self.name, "contractors")
        table = BucketedTable(self.warehouse.spark, folder, key=["contractor_id"])
        paths = "\n".join(sorted(self.inputs.files("raw_contractors")))
        metadata = {"files": hashlib.sha256(paths.encode()).hexdigest()}
        if table.notes() != metadata:
            table.replace(self.inputs.current_contractors(), metadata)
        return table

    def new_totals(self, deltas: DataFrame) -> DataFrame:
        """Add ``deltas`` to the stored totals and return only the affected rows."""
        stored = self.table.read() if self.table.exists() else deltas.limit(0)
        return add_to_totals(deltas, stored, self.key)

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        if any(table.has_batch(batch_id) for table in self._tables):
            # Tables skip batches they have already committed, but Spark only saves streaming
            # aggregation state when the batch is evaluated, so force evaluation with a noop write.
            batch.write.format("noop").mode("append").save()
        self.apply(batch, batch_id)
