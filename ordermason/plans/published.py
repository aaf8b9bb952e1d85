"""Version pinning for mart releases, and business reports that read only the published marts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from ordermason.operators import activity, retention, revenue
from ordermason.operators.marts import fact_as_orders
from ordermason.sources.csv_files import export_result
from ordermason.sources.journal import Journal
from ordermason.sources.warehouse import Warehouse

_MARTS = ("fct_orders", "dim_contractors")

# Report name -> function of the orders, the contractor dimension and the as-of date.
REPORTS: dict[str, Callable[[DataFrame, DataFrame, date], DataFrame]] = {
    "mrr_trend": lambda orders, dim, as_of: revenue.mrr_trend(orders, as_of),
    "mrr_movements": lambda orders, dim, as_of: revenue.mrr_movements(orders, as_of),
    "regional_aov": lambda orders, dim, as_of: revenue.regional_aov(orders, dim),
    "first_order_cohorts": lambda orders, dim, as_of: retention.first_order_cohorts(
        orders
    ),
    "retention_flags": lambda orders, dim, as_of: retention.retention_flags(
        orders, dim
    ),
    "retention_by_plan": lambda orders, dim, as_of: retention.retention_by_plan(
        orders, dim
    ),
    "cohort_retention_matrix": lambda orders, dim, as_of: retention.cohort_retention_matrix(
        orders
    ),
    "monthly_activity": lambda orders, dim, as_of: activity.monthly_activity(orders),
    "lapsed_contractors": activity.lapsed_contractors,
}


@contextmanager
def releasing(warehouse: Warehouse) -> Iterator[None]:
    """Pin reports to the current mart versions until the ``with`` block has replaced every mart.

    If the block fails or is interrupted, the versions stay pinned until a later release completes.
    """
    journal = _release_journal(warehouse)
    entry = journal.latest()
    if not entry.get("pinned"):
        versions = {name: warehouse.table("marts", name).version() for name in _MARTS}
        entry = journal.add(entry, {"pinned": versions})
    yield
    journal.add(entry, {"pinned": {}})


def report(warehouse: Warehouse, name: str, as_of: date) -> DataFrame:
    """Run the named report from ``REPORTS`` against the published fact and dimension tables."""
    pinned = _release_journal(warehouse).latest().get("pinned", {})
    fact, dim = (
        warehouse.table("marts", mart).read(version=pinned.get(mart)) for mart in _MARTS
    )
    return REPORTS[name](fact_as_orders(fact), dim, as_of)


def export_report(warehouse: Warehouse, name: str, as_of: date) -> DataFrame:
    """Export a :func:`report` as CSV to ``results/<name>`` and return the exported rows."""
    return export_result(
        report(warehouse, name, as_of), warehouse.folder("results", name)
    )


def _release_journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.spark, warehouse.folder("state", "releases"))
