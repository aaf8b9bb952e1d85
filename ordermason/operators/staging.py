"""Staging models: the cleaned, typed version of each feed, read by all downstream models.

Staging drops only rows with a missing identifier or an invalid amount. Unparseable timestamps,
unknown categories and duplicate keys are kept so that the data quality checks can report them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermason.domain import ORDER_STATUSES, PLAN_TIERS
from ordermason.functions import parsing
from ordermason.functions.numbers import MONEY_TOTAL
from ordermason.operators.keys import get_latest_per_key


@dataclass(frozen=True)
class ValidationRule:
    """A condition that a raw row must meet, with the reason and value to report on rejection."""

    reason: str
    condition: str
    offending_text: str = "string(NULL)"


@dataclass(frozen=True)
class StagingModel:
    """Cleaning rules for one feed, as SQL expressions over its raw and ``parsed`` columns.

    The staged DataFrame, the catalog view and the rejected rows are all derived from these rules,
    which keeps them consistent.
    """

    parsed: Mapping[str, str]
    requirements: Sequence[ValidationRule]
    columns: Mapping[str, str]

    def clean(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the valid, cleaned rows of ``raw``, appending the raw columns in ``keep``."""
        return (
            self._parse(raw)
            .filter(self._accepted())
            .selectExpr(*self._select_list(), *keep)
        )

    def with_verdict(self, raw: DataFrame) -> DataFrame:
        """Add an ``is_accepted`` flag indicating whether :meth:`clean` would keep each row.

        Only the columns referenced by a validation rule are parsed.
        """
        predicate = self._accepted()
        required_exprs = {
            name: expression
            for name, expression in self.parsed.items()
            if name in predicate
        }
        parsed = raw.selectExpr("*", parsing.parse_once(required_exprs))
        return parsed.withColumn("is_accepted", expr(predicate)).drop(*required_exprs)

    def view_sql(self, raw_table: str) -> str:
        """Build the SQL query that stages the catalog table ``raw_table``."""
        return (
            f"SELECT {', '.join(self._select_list())} "
            f"FROM (SELECT *, {parsing.parse_once(self.parsed)} FROM {raw_table}) "
            f"WHERE {self._accepted()}"
        )

    def rejects(self, raw: DataFrame) -> DataFrame:
        """Return rejected raw rows with the first failed rule's ``reason`` and ``bad_value``."""
        when_clauses = " ".join(
            f"WHEN NOT ({rule.condition}) "
            f"THEN named_struct('reason', '{rule.reason}', 'bad_value', {rule.offending_text})"
            for rule in self.requirements
        )
        return (
            self._parse(raw)
            .withColumn("_verdict", expr(f"CASE {when_clauses} END"))
            .filter(f"NOT ({self._accepted()})")
            .select("*", "_verdict.*")
            .drop("_verdict", *self.parsed)
        )

    def _parse(self, raw: DataFrame) -> DataFrame:
        return raw.selectExpr("*", parsing.parse_once(self.parsed))

    def _accepted(self) -> str:
        return " AND ".join(rule.condition for rule in self.requirements)

    def _select_list(self) -> list[str]:
        return [f"{expression} AS {name}" for name, expression in self.columns.items()]


def plan_tier(plan_expr: str) -> str:
    """Build SQL that maps a cleaned plan name to its tier, or 0 if the plan is unknown or null."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {tier}" for name, tier in PLAN_TIERS.items()
    )
    return f"CASE {plan_expr} {when_clauses} ELSE 0 END"


def _not_null_rules(*columns: str) -> list[ValidationRule]:
    return [ValidationRule(f"null_{name}", f"{name} IS NOT NULL") for name in columns]


ORDERS = StagingModel(
    parsed={
        "_time": parsing.iso_time("created_at"),
        "_amount": parsing.money("total_amount"),
    },
    requirements=[
        *_not_null_rules("order_id", "contractor_id"),
        ValidationRule("unreadable_amount", "_amount IS NOT NULL", "total_amount"),
        ValidationRule("negative_amount", "_amount >= 0", "total_amount"),
    ],
    columns={
        "order_id": "trim(order_id)",
        "contractor_id": "trim(contractor_id)",
        "created_at": "_time",
        "created_date": "date(_time)",
        "created_month": "trunc(date(_time), 'month')",
        "status": parsing.category("status"),
        "total_amount": "_amount",
        **{
            f"is_{name}": f"{parsing.category('status')} <=> '{name}'"
            for name in ORDER_STATUSES
        },
    },
)

CONTRACTORS = StagingModel(
    parsed={"_signed_up": parsing.written_date("created_at")},
    requirements=_not_null_rules("contractor_id", "name"),
    columns={
        "contractor_id": "trim(contractor_id)",
        "contractor_name": "trim(name)",
        "region": parsing.category("region"),
        "plan_type": parsing.category("plan_type"),
        "plan_tier": plan_tier(parsing.category("plan_type")),
        "created_date": "_signed_up",
    },
)

ORDER_ITEMS = StagingModel(
    parsed={
        "_quantity": parsing.quantity("quantity"),
        "_price": parsing.money("unit_price"),
    },
    requirements=[
        *_not_null_rules("item_id", "order_id", "product_id"),
        ValidationRule("unreadable_quantity", "_quantity IS NOT NULL", "quantity"),
        ValidationRule("nonpositive_quantity", "_quantity > 0", "quantity"),
        ValidationRule("unreadable_price", "_price IS NOT NULL", "unit_price"),
        ValidationRule("nonpositive_price", "_price > 0", "unit_price"),
    ],
    columns={
        "item_id": "trim(item_id)",
        "order_id": "trim(order_id)",
        "product_id": "trim(product_id)",
        "quantity": "_quantity",
        "unit_price": "_price",
        "line_amount": f"CAST(_quantity * _price AS {MONEY_TOTAL})",
    },
)

MODELS = {"orders": ORDERS, "contractors": CONTRACTORS, "order_items": ORDER_ITEMS}


def stg_orders(
    raw: DataFrame, keep: Sequence[str] = (), parse_dates: bool = True
) -> DataFrame:
    """Stage orders that have both ids and a non-negative amount. Status flags are never null.

    Spark cannot prune columns produced by ``parse_once``. Pass ``parse_dates=False`` to skip
    reading and parsing timestamps; ``created_at``, ``created_date`` and ``created_month`` are then
    null.
    """
    undated_model = replace(
        ORDERS, parsed={**ORDERS.parsed, "_time": "timestamp(NULL)"}
    )
    return (ORDERS if parse_dates else undated_model).clean(raw, keep)


def stg_order_items(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage lines with all three ids and a positive quantity and price, adding ``line_amount``."""
    return ORDER_ITEMS.clean(raw, keep)


def stg_contractors(raw: DataFrame, as_of: date) -> DataFrame:
    """Stage contractors that have an id and a name, adding plan tier and tenure on ``as_of``."""
    return with_tenure(CONTRACTORS.clean(raw), as_of)


def with_tenure(cleaned: DataFrame, as_of: date) -> DataFrame:
    """Add tenure to cleaned contractor rows, producing the :func:`stg_contractors` schema."""
    return cleaned.selectExpr(*_select_exprs_with_tenure(as_of))


def view_sql(feed: str, raw_table: str, as_of: date) -> str:
    """Build the SQL query for the staging model of ``feed`` over catalog table ``raw_table``."""
    query = MODELS[feed].view_sql(raw_table)
    if feed == "contractors":
        return f"SELECT {', '.join(_select_exprs_with_tenure(as_of))} FROM ({query})"
    return query


def current_contractors(raw: DataFrame) -> DataFrame:
    """Clean the raw contractor feed and deduplicate it with :func:`get_latest_contractors`."""
    return get_latest_contractors(CONTRACTORS.clean(raw, keep=["loaded_at"]))


def get_latest_contractors(cleaned: DataFrame) -> DataFrame:
    """Return the most recently loaded row per contractor, breaking ties by the greatest values."""
    order_by = ["loaded_at", "contractor_name", "region", "plan_type", "created_date"]
    return get_latest_per_key(cleaned, ["contractor_id"], order_by).drop("loaded_at")


def _select_exprs_with_tenure(as_of: date) -> list[str]:
    return [
        "contractor_id",
        "contractor_name",
        "region",
        "plan_type",
        "created_date",
        f"datediff(DATE '{as_of}', created_date) AS days_on_platform",
        "plan_tier",
    ]
