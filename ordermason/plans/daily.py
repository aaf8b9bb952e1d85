"""End-to-end daily pipeline: stage CSV drops, build marts, run data tests and compute features."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from ordermason.functions.frames import union_labelled
from ordermason.operators.quality import FACT_ERRORS
from ordermason.plans.cycle import WarehouseCycle
from ordermason.plans.ingest import ingest_feed, ingested_inputs, staged
from ordermason.plans.quality import QualityResult
from ordermason.schemas import FEEDS
from ordermason.session import run_concurrently
from ordermason.sources.warehouse import Warehouse


class DailyRefresh(WarehouseCycle):
    """A warehouse cycle that first ingests new CSV drops.

    All data tests are reported, but only error-level checks on the fact table block a release.
    """

    def __init__(self, warehouse: Warehouse, as_of: date, run_id: str | None = None):
        super().__init__(warehouse, ingested_inputs(warehouse), as_of, run_id)

    def run(self) -> QualityResult:
        self._once("ingest", self.ingest)
        return super().run()

    def ingest(self) -> None:
        """Stage new drops and store their raw values as model inputs."""
        run_concurrently(self.spark, partial(ingest_feed, self.warehouse), FEEDS)

    def count_touched(self, after_run: int) -> None:
        """Skip counting affected orders, since this report does not include them."""

    def may_release(self, failures: Mapping[str, int]) -> bool:
        return not any(failures[name] for name in FACT_ERRORS)

    def report(
        self, affected_count: int | None, failures: Mapping[str, int]
    ) -> DataFrame:
        """Return the row count of every output, including unpublished ones."""
        passed = self.may_release(failures)
        staged_feeds = {
            f"ingest_{feed}": staged(self.warehouse, feed, find_extras=False)
            for feed in FEEDS
        }
        violations = {
            "fact_error_suite": self.errors.read(),
            "fact_warning_suite": self.warnings.read(),
        }
        counts_by_stage = {
            "ingest": _row_counts(staged_feeds, released=True),
            "model": _row_counts(self.marts.read(), released=passed),
            "test": _row_counts(violations, released=True),
            "features": _row_counts(
                {"churn_features": self.features.read()}, released=passed
            ),
        }
        return union_labelled("stage", counts_by_stage)


def _row_counts(outputs: Mapping[str, DataFrame], released: bool) -> DataFrame:
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in outputs.items()
    }
    return union_labelled("output", counts).withColumn("released", lit(released))
