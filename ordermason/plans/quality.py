"""Data quality jobs that run before the marts are published."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermason.functions.frames import create_literal_df, union_all
from ordermason.functions.numbers import total
from ordermason.operators import marts
from ordermason.operators.changes import order_events
from ordermason.operators.freshness import check_source_freshness
from ordermason.operators.quality import SEVERITIES, failure_counts, with_failed_checks
from ordermason.plans.facts import FACT_LAYOUT, fact_table, rebuild_fact
from ordermason.plans.published import releasing
from ordermason.session import materialize, run_concurrently
from ordermason.sources import files
from ordermason.sources.inputs import Inputs
from ordermason.sources.tables import Table
from ordermason.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOG_LEVELS = {"pass": logging.DEBUG, "warn": logging.WARNING, "error": logging.ERROR}


@dataclass(frozen=True)
class QualityResult:
    """A data quality report and its pass/fail outcome. Errors fail it; warnings do not."""

    report: DataFrame
    passed: bool


class CandidateMarts:
    """The three marts, built in a separate directory and hidden from readers until published."""

    def __init__(self, warehouse: Warehouse, folder: str):
        self.warehouse = warehouse
        self.fact = Table(warehouse.spark, f"{folder}/fct_orders", **FACT_LAYOUT)
        self.dim = Table(warehouse.spark, f"{folder}/dim_contractors")
        self.metrics = Table(warehouse.spark, f"{folder}/mart_contractor_metrics")
        self._totals = Table(warehouse.spark, f"{folder}/order_totals")

    def build_from_fact(self, contractors: DataFrame, as_of: date) -> None:
        """Write the dimension and metrics mart from one scan of the already written fact table."""
        orders = marts.fact_as_orders(self.fact.read())
        totals = self._store_totals(orders)
        outputs = {
            self.dim: marts.dim_contractors(contractors, orders, as_of, totals),
            self.metrics: marts.contractor_metrics(contractors, orders, as_of, totals),
        }
        run_concurrently(
            self.warehouse.spark, lambda table: table.replace(outputs[table]), outputs
        )

    def totals(self) -> DataFrame:
        """Return the fact's :func:`marts.order_totals`, plus ``line_total`` per contractor ID."""
        if self._totals.exists():
            return self._totals.read()
        return self._store_totals(marts.fact_as_orders(self.fact.read()))

    def read(self) -> dict[str, DataFrame]:
        """Return the candidate marts, keyed by table name."""
        return {
            "fct_orders": self.fact.read(),
            "dim_contractors": self.dim.read(),
            "mart_contractor_metrics": self.metrics.read(),
        }

    def publish(self) -> None:
        """Point the tables in the ``marts`` zone at the candidate files."""
        with releasing(self.warehouse):
            fact_table(self.warehouse).adopt(self.fact)
            self.warehouse.table("marts", "dim_contractors").adopt(self.dim)
            self.warehouse.table("marts", "mart_contractor_metrics").adopt(self.metrics)

    def _store_totals(self, orders: DataFrame) -> DataFrame:
        line_total = total("calculated_total_amount").alias("line_total")
        return self._totals.replace(marts.order_totals(orders, line_total))


def run_checks(
    models: Mapping[str, DataFrame],
    now: datetime,
    violations: DataFrame | None = None,
    declared: DataFrame | None = None,
) -> dict[str, int]:
    """Run and log all quality checks on the six models and return the failure count per check."""
    # Safe to collect: there is at most one row per check, regardless of data volume.
    counts = dict(failure_counts(models, now, violations, declared).collect())
    failures = dict.fromkeys(SEVERITIES, 0) | counts
    for name, count in failures.items():
        log.log(
            _LOG_LEVELS[_get_check_status(name, count)], "%s: %d failures", name, count
        )
    return failures


def build_check_report(
    spark: SparkSession, failures: Mapping[str, int], published: bool
) -> DataFrame:
    """Return one row per check, with ``status`` set to ``pass`` or, on failure, its severity."""
    rows = [
        {
            "check_name": name,
            "severity": SEVERITIES[name],
            "failures": count,
            "status": _get_check_status(name, count),
            "published": published,
        }
        for name, count in failures.items()
    ]
    schema = "check_name string, severity string, failures bigint, status string, published boolean"
    return create_literal_df(spark, rows, schema)


def quality_gate(warehouse: Warehouse, inputs: Inputs, now: datetime) -> QualityResult:
    """Build candidate marts, run all quality checks, and publish only if there are no errors.

    If publishing is blocked, readers still see the marts from the last successful run. The report
    is written to ``quality.report`` either way.
    """
    fact = rebuild_fact(warehouse, inputs.orders(), inputs.items())
    candidate = _build_candidate_marts(warehouse, inputs, fact, now.date())
    failures = run_checks(inputs.staging_models(now.date()) | candidate.read(), now)
    passed = all(
        _get_check_status(name, count) != "error" for name, count in failures.items()
    )
    if passed:
        candidate.publish()
    report = build_check_report(warehouse.spark, failures, passed)
    return QualityResult(warehouse.table("quality", "report").replace(report), passed)


def check_freshness(inputs: Inputs, now: datetime) -> QualityResult:
    """Check and log the age of each feed's latest load as of ``now``."""
    report = materialize(check_source_freshness(inputs.raw_feeds(), now))
    feeds = report.select("feed", "age_hours", "status").collect()
    for feed, age_hours, status in feeds:
        log.log(
            _LOG_LEVELS[status],
            "The %s feed was last loaded %s hours ago.",
            feed,
            age_hours,
        )
    return QualityResult(report, all(feed.status != "error" for feed in feeds))


def quarantine_fact(warehouse: Warehouse, inputs: Inputs, now: datetime) -> DataFrame:
    """Publish valid fact rows and move invalid ones to ``quality.fct_orders_quarantine``.

    Both tables are overwritten. The quarantine table is written first, so invalid rows are always
    recorded before they are removed from the fact table. Returns the quarantined rows.
    """
    quarantined, valid_rows = _quarantine_invalid_rows(
        warehouse, inputs, inputs.orders(), now
    )
    fact_table(warehouse).replace(valid_rows)
    return quarantined


def publish_valid_marts(
    warehouse: Warehouse, inputs: Inputs, now: datetime
) -> DataFrame:
    """Merge order events, quarantine invalid rows, and publish all marts from the valid rows.

    Returns the quarantined rows.
    """
    events = (
        [order_events(inputs.table("order_changes"))]
        if inputs.has("order_changes")
        else []
    )
    quarantined, valid_rows = _quarantine_invalid_rows(
        warehouse, inputs, union_all([inputs.orders(), *events]), now
    )
    _build_candidate_marts(warehouse, inputs, valid_rows, now.date()).publish()
    return quarantined


def _quarantine_invalid_rows(
    warehouse: Warehouse, inputs: Inputs, orders: DataFrame, now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the quarantine table with invalid fact rows and return ``(quarantined, valid)``."""
    fact = rebuild_fact(warehouse, orders, inputs.items())
    checked = materialize(with_failed_checks(fact, inputs.contractors(now.date()), now))
    invalid_rows = checked.filter("failed_checks != ''").select(
        *marts.FACT_COLUMNS, "failed_checks"
    )
    quarantined = warehouse.table("quality", "fct_orders_quarantine").replace(
        invalid_rows
    )
    return quarantined, checked.filter("failed_checks = ''").drop("failed_checks")


def _build_candidate_marts(
    warehouse: Warehouse, inputs: Inputs, fact: DataFrame, as_of: date
) -> CandidateMarts:
    candidate = CandidateMarts(
        warehouse, files.new_subfolder(warehouse.folder("candidates"))
    )
    candidate.fact.replace(fact)
    candidate.build_from_fact(inputs.contractors(as_of), as_of)
    return candidate


def _get_check_status(check_name: str, failure_count: int) -> str:
    return SEVERITIES[check_name] if failure_count else "pass"
