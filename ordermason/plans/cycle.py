"""Daily warehouse cycle: process new loads, then rebuild, test and publish the marts."""

import logging
from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import StructType

from ordermason.functions.dates import end_of_day
from ordermason.functions.numbers import coalesce_zero, sum_or_zero
from ordermason.operators import quality, staging
from ordermason.operators.constraints import DeclaredChecks
from ordermason.operators.features import churn_features
from ordermason.operators.marts import fact_as_orders
from ordermason.plans.facts import IncrementalFact, working_fact_table
from ordermason.plans.features import FEATURE_TABLE, FeatureStore
from ordermason.plans.quality import (
    CandidateMarts,
    QualityResult,
    build_check_report,
    run_checks,
)
from ordermason.schemas import FEEDS
from ordermason.session import run_concurrently
from ordermason.sources import batches, files
from ordermason.sources.inputs import Inputs
from ordermason.sources.tables import Table
from ordermason.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class WorkingModels(IncrementalFact):
    """The working fact table and the cleaned rows processed so far from all three feeds.

    Data tests cover the full history, so the cleaned rows are stored to avoid reparsing old loads.
    """

    def __init__(self, warehouse: Warehouse, inputs: Inputs):
        super().__init__(warehouse, inputs, working_fact_table(warehouse))

    def staged_folder(self, feed: str) -> str:
        """Return the folder that stores the cleaned rows of ``feed``."""
        return f"{self.folder}/stg_{feed}"

    def staged(self, feed: str) -> DataFrame:
        """Read the cleaned rows of ``feed``, including ``loaded_at``."""
        folder = self.staged_folder(feed)
        schema = self._schema(feed)
        staged_df = self.inputs.spark.read.schema(schema).parquet(
            folder, recursiveFileLookup=True
        )
        return batches.exclude_rolled_back_rows(staged_df, folder)

    def _staged_in(self, run: int) -> dict[str, DataFrame]:
        def stage_feed(feed: str) -> DataFrame:
            cleaned_df = self._cleaned_after(feed, run - 1)
            path = batches.add(cleaned_df, self.staged_folder(feed), run)
            return self.inputs.spark.read.schema(cleaned_df.schema).parquet(path)

        return run_concurrently(self.inputs.spark, stage_feed, FEEDS)

    def _staged_after(self, feed: str, run: int) -> DataFrame:
        if later_runs := range(run + 1, self._loads.last_run() + 1):
            folder = self.staged_folder(feed)
            return batches.read(
                self.inputs.spark, folder, later_runs, self._schema(feed)
            )
        return super()._staged_after(feed, run)

    def _schema(self, feed: str) -> StructType:
        """Return the schema of the cleaned rows, avoiding a Spark job to infer it from files."""
        return self._cleaned_after(feed, self._loads.last_run()).schema


class WarehouseCycle:
    """One run for ``as_of`` over the raw tables and order events, stored in ``runs/<run_id>``.

    Restarting a run resumes from its first incomplete stage. To reprocess a completed day, for
    example after a late drop, use a new ``run_id``. ``loaded_before`` and ``changed_before``
    defer later loads and events to a future run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        inputs: Inputs,
        as_of: date,
        run_id: str | None = None,
        loaded_before: datetime | None = None,
        changed_before: datetime | None = None,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.as_of = as_of
        self.cutoffs = {f"raw_{feed}": loaded_before for feed in FEEDS}
        if inputs.has("order_changes"):
            self.cutoffs["order_changes"] = changed_before
        self.folder = warehouse.folder("runs", run_id or str(as_of))
        self.working = WorkingModels(warehouse, inputs)
        self.marts = CandidateMarts(warehouse, self.folder)
        self.errors = Table(self.spark, f"{self.folder}/fact_error_suite")
        self.warnings = Table(self.spark, f"{self.folder}/fact_warning_suite")
        self.declared = Table(self.spark, f"{self.folder}/failing_values")
        self.checks = Table(self.spark, f"{self.folder}/checks")
        self.features = Table(self.spark, f"{self.folder}/churn_features")

    def run(self) -> QualityResult:
        """Run all stages, then publish the marts and features unless a blocking check failed."""
        start_state = self._once(
            "start", lambda: {"after_run": self.working.last_run()}
        )
        build_result = self._once(
            "model", lambda: self.build_models(start_state["after_run"])
        )
        failures = self._once("test", self.test_models)
        self._once("features", self.build_features)
        passed = self.may_release(failures)
        if passed:
            self._once("release", self.release)
        else:
            log.error(
                "Blocking checks failed; marts and features of %s are held back.",
                self.as_of,
            )
        if (affected_count := build_result["orders_touched"]) is None:
            # The models were built by a run type that skips this count, such as DailyRefresh.
            affected_count = self.count_touched(start_state["after_run"])
        return QualityResult(self.report(affected_count, failures), passed)

    def build_models(self, after_run: int) -> dict[str, int | None]:
        """Update the working fact table and build the other marts from it without publishing them.

        Returns the result of :meth:`count_touched` under the ``orders_touched`` key.
        """
        self.working.take_loads(self.cutoffs)
        self.marts.fact.adopt(self.working.table)
        contractors = staging.with_tenure(
            self.working.staged("contractors"), self.as_of
        )
        count_orders = partial(self.count_touched, after_run)
        build_marts = partial(self.marts.build_from_fact, contractors, self.as_of)
        return {
            "orders_touched": run_concurrently(
                self.spark, call, [build_marts, count_orders]
            )[count_orders]
        }

    def count_touched(self, after_run: int) -> int | None:
        """Count the orders affected by the working fact table's runs after ``after_run``."""
        return self.working.touched_after(after_run).count()

    def test_models(self) -> dict[str, int]:
        """Run all data tests, publish results to the ``quality`` zone and return failure counts."""
        now = end_of_day(self.as_of)
        marts = self.marts.read()
        models = {f"stg_{feed}": self.working.staged(feed) for feed in FEEDS} | marts
        fact = marts["fct_orders"]
        dim = marts["dim_contractors"]
        declared_checks = DeclaredChecks(models, quality.MODEL_CONSTRAINTS)

        def find_errors() -> None:
            failing_values = self.declared.replace(declared_checks.failing_values())
            self.errors.replace(quality.error_suite(fact, dim, now, failing_values))

        def find_warnings() -> None:
            self.warnings.replace(quality.warning_suite(fact, self.as_of))

        run_concurrently(self.spark, call, [find_errors, find_warnings])
        violations = self.errors.read().union(self.warnings.read())
        declared_failures = declared_checks.failure_counts(self.declared.read())
        failures = run_checks(models, now, violations, declared_failures)
        self.checks.replace(
            build_check_report(self.spark, failures, self.may_release(failures))
        )
        self.warehouse.table("quality", "fact_errors").adopt(self.errors)
        self.warehouse.table("quality", "fact_warnings").adopt(self.warnings)
        self.warehouse.table("quality", "report").adopt(self.checks)
        return failures

    def build_features(self) -> None:
        """Build the daily feature snapshot from the updated fact table without publishing it."""
        contractors = staging.get_latest_contractors(self.working.staged("contractors"))
        orders = fact_as_orders(self.marts.fact.read())
        self.features.replace(churn_features(contractors, orders, [self.as_of]))

    def may_release(self, failures: Mapping[str, int]) -> bool:
        """Return whether all blocking checks passed, given the failure count of each check."""
        return not any(
            failures[name] for name in (*quality.DECLARED_CHECKS, *quality.FACT_ERRORS)
        )

    def release(self) -> None:
        """Publish the marts and features, and append the snapshot to the feature store."""
        self.marts.publish()
        self.warehouse.table(*FEATURE_TABLE).adopt(self.features)
        store = FeatureStore(self.warehouse)
        store.append(self.features.read())
        store.renew_serving_table()

    def report(self, affected_count: int, failures: Mapping[str, int]) -> DataFrame:
        """Return a one-row summary of affected orders, fact totals and failures by category."""
        checks_by_category = {
            "declared_failures": quality.DECLARED_CHECKS,
            "fact_errors": quality.FACT_ERRORS,
            "fact_warnings": quality.FACT_WARNINGS,
        }
        counts = {
            category: sum(failures[name] for name in names)
            for category, names in checks_by_category.items()
        }
        churn_risk_count = (
            self.marts.dim.read().agg(count_if("is_at_churn_risk")).scalar()
        )
        totals = self.marts.totals().agg(
            coalesce_zero(F.sum("total_orders")).alias("fact_rows"),
            sum_or_zero("total_spend").alias("spend"),
            sum_or_zero("line_total").alias("line_total"),
        )
        return totals.select(
            lit(self.as_of).alias("run_date"),
            lit(affected_count).cast("bigint").alias("orders_touched"),
            "*",
            churn_risk_count.alias("churn_risk_rows"),
            *[
                lit(count).cast("bigint").alias(category)
                for category, count in counts.items()
            ],
            lit(self.may_release(failures)).alias("released"),
        )

    def _once(self, stage: str, run_stage: Callable[[], dict | None]) -> dict:
        """Call ``run_stage`` unless ``stage`` already completed, and return the saved result."""
        marker_path = f"{self.folder}/_finished/{stage}.json"
        if files.exists(self.spark, marker_path):
            log.info(
                "Skipping the %s stage, which an earlier start has finished.", stage
            )
        else:
            log.info("Starting the %s stage.", stage)
            files.write_json(self.spark, marker_path, run_stage() or {})
        return files.read_json(self.spark, marker_path)
