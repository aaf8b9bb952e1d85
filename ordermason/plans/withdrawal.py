"""Roll back a bad daily load of orders and order items."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, when

from ordermason.functions.frames import union_all
from ordermason.functions.numbers import sum_or_zero
from ordermason.plans.cycle import WorkingModels
from ordermason.plans.facts import FACT_FEEDS, IncrementalFact, fact_table
from ordermason.plans.ingest import ingested_inputs
from ordermason.plans.models import register_raw_table
from ordermason.session import materialize
from ordermason.sources import batches
from ordermason.sources.tables import Table
from ordermason.sources.warehouse import Warehouse

_METRICS = ("rows", "amount", "line_total")


def roll_back_drop(warehouse: Warehouse, load_date: date) -> DataFrame:
    """Roll back the rows loaded on ``load_date`` from the staging zone, raw tables and fact table.

    Only orders in that load are rewritten, and merged events are preserved. The same files are not
    re-ingested, but a new delivery for that date is accepted. Call this again to resume an
    interrupted rollback. The other marts are refreshed by the next daily run.

    Returns one row per affected order that had fact rows, with the action (``removed`` or
    ``corrected``) and the row count, amount and line total before and after the rollback.
    """
    spark = warehouse.spark
    inputs = ingested_inputs(warehouse)
    published = IncrementalFact(warehouse, inputs, fact_table(warehouse))
    working = WorkingModels(warehouse, inputs)
    facts = [fact for fact in (working, published) if fact.table.exists()]
    if not facts:
        raise FileNotFoundError("There is no stored fact yet; build it first.")
    for fact in facts:
        fact.resume()

    # Save the rollback state first: the load's rows cannot be looked up once reads exclude them.
    state_table = Table(spark, warehouse.folder("state", "withdrawals", str(load_date)))
    if not state_table.notes().get("last_batches"):
        folders = [
            *[inputs.path(f"raw_{feed}") for feed in FACT_FEEDS],
            *[warehouse.folder("staging", feed) for feed in FACT_FEEDS],
            *[working.staged_folder(feed) for feed in FACT_FEEDS if working in facts],
        ]
        last_batches = {
            folder: batches.latest_batch_number(spark, folder) for folder in folders
        }
        source_rows = union_all(
            [inputs.orders(["loaded_at"]), inputs.items(["loaded_at"])]
        )
        order_ids = materialize(
            source_rows.filter(to_date("loaded_at") == load_date)
            .select("order_id")
            .distinct()
        )
        fact_rows = facts[0].table.read(matching=order_ids)
        state_table.replace(
            _with_fact_metrics(fact_rows, order_ids, "before"),
            {"last_batches": last_batches},
        )

    for folder, last_batch in state_table.notes()["last_batches"].items():
        batches.withdraw(spark, folder, load_date, last_batch)
    for feed in FACT_FEEDS:
        if not warehouse.table("raw", feed).exists():
            register_raw_table(warehouse, inputs, feed)
    metrics_before = state_table.read()
    rebuilt_facts = [fact.rebuild(metrics_before.select("order_id")) for fact in facts]
    changes = _with_fact_metrics(rebuilt_facts[0], metrics_before, "after").filter(
        "rows_before > 0"
    )
    action = (
        when(col("rows_after") == 0, "removed").otherwise("corrected").alias("action")
    )
    metric_cols = [
        f"{metric}_{suffix}" for metric in _METRICS for suffix in ("before", "after")
    ]
    return state_table.replace(changes.select("order_id", action, *metric_cols))


def _with_fact_metrics(fact: DataFrame, orders: DataFrame, suffix: str) -> DataFrame:
    """Add ``_METRICS`` aggregated from ``fact`` to ``orders``, one row per ID; 0 if unmatched."""
    amount = col("order_total_amount")
    existing_cols = orders.drop("order_id").columns
    metric_exprs = (
        count(amount),
        sum_or_zero(amount),
        sum_or_zero("calculated_total_amount"),
    )
    return (
        union_all([fact, orders])
        .groupBy("order_id")
        .agg(*map(F.max, existing_cols), *metric_exprs)
        .toDF(
            "order_id", *existing_cols, *[f"{metric}_{suffix}" for metric in _METRICS]
        )
    )
