"""Data quality checks for the order model. Errors block publishing; warnings do not."""

from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ordermason.domain import (
    ACTIVITY_STATUSES,
    AMOUNT_TOLERANCE,
    ORDER_STATUSES,
    PLAN_TIERS,
    REGIONS,
)
from ordermason.functions.frames import union_all
from ordermason.operators import staging
from ordermason.operators.constraints import (
    Check,
    Constraints,
    DeclaredChecks,
    build_checks,
    failed_check_names,
    find_failing_rows,
    find_key_conflicts,
)
from ordermason.operators.keys import join_skewed
from ordermason.operators.spikes import monthly_volume_spikes
from ordermason.schemas import FEED_COLUMNS
from ordermason.session import materialize

_SOURCE_COLUMNS = {
    **FEED_COLUMNS,
    "contractors": (
        "contractor_id",
        "contractor_name",
        "region",
        "plan_type",
        "created_date",
    ),
}
_SEGMENTS = {"region": REGIONS, "plan_type": tuple(PLAN_TIERS)}

MODEL_CONSTRAINTS = {
    "stg_orders": Constraints(
        key="order_id",
        required=("order_id", "contractor_id", "created_at", "total_amount"),
        accepted={"status": ORDER_STATUSES},
    ),
    "stg_contractors": Constraints(
        key="contractor_id",
        required=("contractor_id", "contractor_name", "created_date"),
        accepted=_SEGMENTS,
    ),
    "stg_order_items": Constraints(
        key="item_id",
        required=("item_id", "order_id", "product_id"),
        parents={"order_id": ("stg_orders", "order_id")},
    ),
    "fct_orders": Constraints(
        key="order_id",
        required=(
            "order_id",
            "contractor_id",
            "created_at",
            "status",
            "order_total_amount",
        ),
        accepted={"status": ORDER_STATUSES},
        parents={"contractor_id": ("dim_contractors", "contractor_id")},
    ),
    "dim_contractors": Constraints(
        key="contractor_id",
        required=("contractor_id",),
        accepted={**_SEGMENTS, "activity_status": ACTIVITY_STATUSES},
    ),
    "mart_contractor_metrics": Constraints(
        key="contractor_id", required=("contractor_id",)
    ),
}

DUPLICATE_ORDER = "duplicate_order_id"
AMOUNT_DISCREPANCY = "amount_discrepancy"
VOLUME_SPIKE = "volume_spike"

# Blocking row-level checks, evaluated on the output of :func:`_flag_known_contractors`.
_ROW_ERRORS = {
    "null_order_id": "order_id IS NULL",
    "null_contractor_id": "contractor_id IS NULL",
    "missing_contractor_in_dim": "_is_known IS NULL",
    "null_created_at": "created_at IS NULL",
    "invalid_status": f"status NOT IN {ORDER_STATUSES}",
    "negative_order_total": "order_total_amount < 0",
    "completed_order_no_line_items": "is_completed AND line_item_count = 0",
    "future_dated_order": "created_at > TIMESTAMP '{now}'",
    "negative_counts": "line_item_count < 0 OR total_units < 0",
}

DECLARED_CHECKS = tuple(check.name for check in build_checks(MODEL_CONSTRAINTS))
FACT_ERRORS = (DUPLICATE_ORDER, *_ROW_ERRORS)
FACT_WARNINGS = (AMOUNT_DISCREPANCY, VOLUME_SPIKE)
# Severity (``error`` or ``warn``) of every check on the six models.
SEVERITIES = {
    **dict.fromkeys((*DECLARED_CHECKS, *FACT_ERRORS), "error"),
    **dict.fromkeys(FACT_WARNINGS, "warn"),
}


def _row_error_conditions(now: datetime) -> dict[str, Column]:
    return {
        name: expr(condition.format(now=now)) for name, condition in _ROW_ERRORS.items()
    }


def _is_fact_check(kind: str, column: str) -> Column:
    return col("check_name") == Check(kind, "fct_orders", column).name


def _flag_known_contractors(
    fact: DataFrame,
    contractors: DataFrame,
    constraint_failures: DataFrame | None = None,
) -> DataFrame:
    if constraint_failures is None:
        known_ids = (
            contractors.select("contractor_id")
            .distinct()
            .withColumn("_is_known", lit(True))
        )
        return join_skewed(fact, known_ids, ["contractor_id"])
    orphans = constraint_failures.filter(
        _is_fact_check("relationships", "contractor_id")
    )
    # Materialize the ids so Spark knows their size and shuffles the fact table only if they are
    # too large to broadcast.
    unknown_ids = materialize(
        orphans.selectExpr("value AS contractor_id", "true AS _is_unknown")
    )
    is_known = when(
        col("contractor_id").isNotNull() & col("_is_unknown").isNull(), True
    )
    return join_skewed(fact, unknown_ids, ["contractor_id"]).withColumn(
        "_is_known", is_known
    )


def _find_duplicate_order_ids(
    fact: DataFrame, constraint_failures: DataFrame | None = None
) -> DataFrame:
    if constraint_failures is None:
        return (
            fact.groupBy("order_id").count().filter(col("count") > 1).select("order_id")
        )
    # The declared uniqueness check ignores nulls, but multiple null ids count as duplicates here.
    is_duplicate_null = _is_fact_check("not_null", "order_id") & (col("failures") > 1)
    duplicates = constraint_failures.filter(
        _is_fact_check("unique", "order_id") | is_duplicate_null
    )
    return duplicates.selectExpr("value AS order_id")


def _select_violations(df: DataFrame, key: str, test_name: Column) -> DataFrame:
    return df.select(col(key).alias("failing_key"), test_name.alias("test_name"))


def error_suite(
    fact: DataFrame,
    contractors: DataFrame,
    now: datetime,
    constraint_failures: DataFrame | None = None,
) -> DataFrame:
    """Return the order id and check name for every violation of the ten blocking checks.

    Each duplicate id is reported once; the other checks report every failing row. Pass precomputed
    ``MODEL_CONSTRAINTS`` failures for the same tables as ``constraint_failures`` to avoid
    recomputing duplicate ids and unknown contractors.
    """
    flagged = _flag_known_contractors(fact, contractors, constraint_failures)
    errors = find_failing_rows(flagged, _row_error_conditions(now), "check")
    return union_all(
        [
            _select_violations(errors, "order_id", col("check")),
            _select_violations(
                _find_duplicate_order_ids(fact, constraint_failures),
                "order_id",
                lit(DUPLICATE_ORDER),
            ),
        ]
    )


def warning_suite(
    fact: DataFrame, as_of: date, tolerance: Decimal = AMOUNT_TOLERANCE
) -> DataFrame:
    """Return violations of the non-blocking checks.

    These are completed orders whose header and line totals differ by more than ``tolerance``, and
    contractors with a monthly volume spike.
    """
    mismatched_orders = fact.filter(
        col("is_completed") & (F.abs("amount_variance") > tolerance)
    )
    return union_all(
        [
            _select_violations(mismatched_orders, "order_id", lit(AMOUNT_DISCREPANCY)),
            _select_violations(
                monthly_volume_spikes(fact, as_of), "contractor_id", lit(VOLUME_SPIKE)
            ),
        ]
    )


def with_failed_checks(
    fact: DataFrame, contractors: DataFrame, now: datetime
) -> DataFrame:
    """Add ``failed_checks``, a sorted, comma-separated list of the blocking checks each row fails.

    Valid rows get an empty string. All rows with a duplicate id fail, since there is no way to tell
    which one is correct.
    """
    duplicate_ids = _find_duplicate_order_ids(fact).withColumn(
        "_is_repeated", lit(True)
    )
    flagged = _flag_known_contractors(
        join_skewed(fact, duplicate_ids, ["order_id"]), contractors
    )
    checks = {**_row_error_conditions(now), DUPLICATE_ORDER: col("_is_repeated")}
    failed_checks = failed_check_names({name: checks[name] for name in sorted(checks)})
    return flagged.select(*fact.columns, failed_checks.alias("failed_checks"))


def find_duplicate_key_conflicts(raw: DataFrame, feed: str) -> DataFrame:
    """Return the duplicate keys in a feed's staged rows and the source columns that conflict.

    Values are compared after cleaning, so whitespace, case and number formatting are ignored.
    """
    key, *value_cols = _SOURCE_COLUMNS[feed]
    return find_key_conflicts(
        staging.MODELS[feed].clean(raw).select(key, *value_cols), key
    )


def failure_counts(
    models: Mapping[str, DataFrame],
    now: datetime,
    violations: DataFrame | None = None,
    declared_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the ``check_name`` and number of ``failures`` for each failed check on the six models.

    To reuse precomputed results, pass the rows of the error and warning suites as ``violations``
    and the failure counts of the declared checks as ``declared_counts``.
    """
    if violations is None:
        fact = models["fct_orders"]
        dim = models["dim_contractors"]
        violations = error_suite(fact, dim, now).union(warning_suite(fact, now.date()))
    if declared_counts is None:
        declared_counts = DeclaredChecks(models, MODEL_CONSTRAINTS).failure_counts()
    return declared_counts.union(violations.groupBy("test_name").count())
