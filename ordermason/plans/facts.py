"""Maintain ``marts.fct_orders`` through full builds, incremental loads and order change events.

All three preserve the state set by an order's change event until a newer event supersedes it.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordermason.functions.frames import union_all
from ordermason.operators import marts, staging
from ordermason.operators.changes import (
    ORDER_RECENCY,
    get_current_orders,
    get_latest_order_states,
    order_events,
)
from ordermason.operators.keys import add_to_totals, filter_newer_records
from ordermason.session import cached, materialize
from ordermason.sources import files
from ordermason.sources.inputs import Inputs, filter_by_order_ids
from ordermason.sources.loads import LoadTracker
from ordermason.sources.tables import Table
from ordermason.sources.warehouse import Warehouse

FACT_FEEDS = ("orders", "order_items")
# Identify the incremental run or change event that wrote a row. Hidden from catalog readers.
_LINEAGE_COLUMNS = {
    "written_in_run": "int",
    "changed_at": "timestamp",
    "change_id": "bigint",
}
FACT_LAYOUT = {
    "key": ["order_id"],
    "partition_by": ["created_month"],
    "internal": list(_LINEAGE_COLUMNS),
}


def fact_table(warehouse: Warehouse) -> Table:
    """Return the published fact table, partitioned by month and upserted by order ID."""
    return warehouse.table("marts", "fct_orders", **FACT_LAYOUT)


def working_fact_table(warehouse: Warehouse) -> Table:
    """Return the working fact table, which daily runs update even when publishing is blocked."""
    return Table(
        warehouse.spark, warehouse.folder("state", "working_fact"), **FACT_LAYOUT
    )


def fact_rows(orders: DataFrame, line_totals: DataFrame) -> DataFrame:
    """Build fact rows in the stored schema, with nulls for lineage columns not in ``orders``."""
    lineage_columns = [
        (col(name) if name in orders.columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in _LINEAGE_COLUMNS.items()
    ]
    return marts.with_line_totals(orders, line_totals).select(
        *marts.FACT_COLUMNS, *lineage_columns
    )


def rebuild_fact(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Build fact rows from staged ``orders`` and the events merged into the published table."""
    current_orders = _with_merged_events(orders, fact_table(warehouse))
    return fact_rows(current_orders, marts.order_item_totals(items))


def store_fact(warehouse: Warehouse, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Upsert the given orders, leaving other orders unchanged, and return the fact table."""
    fact_df = rebuild_fact(warehouse, orders, items)
    # The source loads of these rows are unknown, so the next refresh must reprocess all loads.
    return (
        fact_table(warehouse)
        .merge(fact_df, {"progress": None})
        .select(*marts.FACT_COLUMNS)
    )


def refresh_fact(
    warehouse: Warehouse, inputs: Inputs, loaded_before: datetime | None = None
) -> None:
    """Incrementally refresh only the orders that have unprocessed headers or line items.

    ``loaded_before`` defers later loads to the next run.
    """
    cutoffs = {f"raw_{feed}": loaded_before for feed in FACT_FEEDS}
    IncrementalFact(warehouse, inputs, fact_table(warehouse)).take_loads(cutoffs)


def merge_order_changes(
    warehouse: Warehouse, inputs: Inputs, raw_events: DataFrame
) -> None:
    """Upsert the state from each order's latest change event into the fact table.

    The event time is stored with the row, so late-arriving older events are ignored. Events are
    also applied to the working fact table so that the next daily release includes them.
    """
    working = working_fact_table(warehouse)
    published = fact_table(warehouse)
    for table in (working, published) if working.exists() else (published,):
        latest_states = get_latest_order_states(raw_events)
        updates = materialize(
            filter_newer_records(latest_states, table.read(), table.key, ORDER_RECENCY)
        )
        items = inputs.items(order_ids=updates.select("order_id"))
        table.upsert(fact_rows(updates, marts.order_item_totals(items)))


class IncrementalFact:
    """A fact ``table`` that is updated incrementally, without reprocessing old loads.

    A separate state table holds the line totals of every order ID, including those with no header
    yet. This lets late-arriving line items be added to their order, and late-arriving headers be
    joined to earlier line items. The fact table's notes record the state folder (``progress``)
    and the last applied ``run``.
    """

    def __init__(self, warehouse: Warehouse, inputs: Inputs, table: Table):
        self.inputs = inputs
        self.table = table
        new_state_folder = files.new_subfolder(
            warehouse.folder("state", "fact_progress")
        )
        self.folder = table.notes().get("progress") or new_state_folder
        self._loads = LoadTracker(inputs, f"{self.folder}/loads")
        self._totals = Table(
            warehouse.spark, f"{self.folder}/line_totals", key=["order_id"]
        )
        self._touched_in: dict[int, DataFrame] = {}

    def last_run(self) -> int:
        """Return the last applied run number, or 0 if the table was not built incrementally."""
        notes = self.table.notes()
        return notes["run"] if notes.get("progress") else 0

    def resume(self) -> None:
        """Complete an interrupted run, if there is one."""
        if self._loads.last_run() > self.last_run():
            self._apply(self._loads.last_run())

    def take_loads(self, cutoffs: Mapping[str, datetime | None]) -> None:
        """Process new rows from each input table in ``cutoffs``, up to its optional cutoff."""
        self.resume()
        if self._loads.start_run(cutoffs):
            self._apply(self._loads.last_run())

    def touched_after(self, run: int) -> DataFrame:
        """Return the distinct order IDs of valid headers, line items and events after ``run``."""
        latest_run = self._loads.last_run()
        if run + 1 == latest_run == self.last_run():
            if latest_run in self._touched_in:
                return self._touched_in[latest_run]
            if self.table.version() == 1:
                # The table holds only this run, and each order has one totals row or no line items.
                ids_without_items = (
                    self.table.read().filter("line_item_count = 0").select("order_id")
                )
                return (
                    self._totals.read()
                    .select("order_id")
                    .union(ids_without_items.distinct())
                )
        dfs = [self._staged_after(feed, run) for feed in FACT_FEEDS] + [
            self._events_after(run)
        ]
        return union_all(df.select("order_id") for df in dfs).distinct()

    def rebuild(self, order_ids: DataFrame) -> DataFrame:
        """Recompute the given orders from raw data, deleting those with no remaining source rows.

        Returns the updated rows for these orders, read from the newly written files.
        """
        read_raw = self._loads.all_taken if self.last_run() else self.inputs.table
        headers, items = (
            staging.MODELS[feed].clean(
                filter_by_order_ids(read_raw(f"raw_{feed}"), order_ids)
            )
            for feed in FACT_FEEDS
        )
        # An ID-only row is a tombstone that deletes the order's existing rows.
        is_tombstone = col("line_item_count").isNull()
        totals = marts.order_item_totals(items)
        if self.last_run():
            totals = self._totals.upsert(
                union_all([totals, order_ids]), deleted=is_tombstone
            )
        fact_df = fact_rows(_with_merged_events(headers, self.table, order_ids), totals)
        return self.table.upsert(union_all([fact_df, order_ids]), deleted=is_tombstone)

    def _apply(self, run: int) -> None:
        staged_feeds = self._staged_in(run)
        new_states = union_all([staged_feeds["orders"], self._events_after(run - 1)])
        new_totals = marts.order_item_totals(staged_feeds["order_items"])
        lineage = {"written_in_run": lit(run)}
        notes = {"progress": self.folder, "run": run}
        if run == 1:
            orders = _with_merged_events(new_states, self.table).withColumns(lineage)
            self.table.merge(fact_rows(orders, self._totals.replace(new_totals)), notes)
            return
        affected_ids = self._touched_in[run] = materialize(self.touched_after(run - 1))
        old_totals = self._totals.read(matching=affected_ids, before_batch=run)
        totals = add_to_totals(
            union_all([new_totals, affected_ids]), old_totals, ["order_id"]
        )
        totals = self._totals.upsert(totals, batch_id=run)
        with cached(
            union_all([new_states, _headers(self.table.read(matching=affected_ids))])
        ) as states:
            orders = get_current_orders(states).withColumns(lineage)
            self.table.upsert(fact_rows(orders, totals), notes=notes)

    def _staged_in(self, run: int) -> dict[str, DataFrame]:
        """Return the cleaned rows of the latest ``run``, keyed by feed."""
        return {feed: self._cleaned_after(feed, run - 1) for feed in FACT_FEEDS}

    def _staged_after(self, feed: str, run: int) -> DataFrame:
        """Return the cleaned rows of runs after ``run``, once staged by :meth:`_staged_in`."""
        return self._cleaned_after(feed, run)

    def _cleaned_after(self, feed: str, run: int) -> DataFrame:
        raw_df = self._loads.taken_after(f"raw_{feed}", run)
        return staging.MODELS[feed].clean(raw_df, keep=["loaded_at"])

    def _events_after(self, run: int) -> DataFrame:
        return order_events(self._loads.taken_after("order_changes", run))


def _headers(fact_df: DataFrame) -> DataFrame:
    return marts.fact_as_orders(fact_df).select(*staging.ORDERS.columns, *ORDER_RECENCY)


def _with_merged_events(
    states: DataFrame, fact: Table, order_ids: DataFrame | None = None
) -> DataFrame:
    """Return the current orders from ``states`` and the change events stored in ``fact``.

    If ``order_ids`` is given, only the stored events of those orders are read.
    """
    if fact.exists():
        events = _headers(fact.read(order_ids)).filter("change_id IS NOT NULL")
        # The events are used three times, so materialize them to avoid repeating the ID lookup.
        states = union_all(
            [states, events if order_ids is None else materialize(events)]
        )
    return get_current_orders(states) if "change_id" in states.columns else states
