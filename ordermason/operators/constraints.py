"""Declarative data quality checks: unique keys, not-null columns, accepted values and foreign keys.

Every check returns its violations, so an empty result means it passed. Only the not-null check
treats a null as a violation.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from ordermason.functions.frames import union_all, union_labelled
from ordermason.functions.numbers import coalesce_zero
from ordermason.operators.keys import join_skewed, estimate_shuffle_partitions


@dataclass(frozen=True)
class Constraints:
    """The constraints declared for one table.

    ``key`` must be unique and identifies failing rows. ``accepted`` maps a column to its allowed
    values, and ``parents`` maps a foreign key column to the table and column it references.
    """

    key: str
    required: Sequence[str] = ()
    accepted: Mapping[str, Sequence[str]] = field(default_factory=dict)
    parents: Mapping[str, tuple[str, str]] = field(default_factory=dict)


@dataclass(frozen=True)
class Check:
    """A single constraint check on one column of a table."""

    kind: str
    model: str
    column: str

    @property
    def name(self) -> str:
        """The name shown in reports, such as ``unique:stg_orders.order_id``."""
        return f"{self.kind}:{self.model}.{self.column}"


def build_checks(constraints: Mapping[str, Constraints]) -> list[Check]:
    """Expand each table's constraints into individual column checks."""
    return [
        Check(kind, model, column)
        for model, spec in constraints.items()
        for kind, columns in (
            ("unique", [spec.key]),
            ("not_null", spec.required),
            ("accepted_values", spec.accepted),
            ("relationships", spec.parents),
        )
        for column in columns
    ]


def failed_check_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none are."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def find_failing_rows(
    df: DataFrame, conditions: Mapping[str, Column], name_col: str
) -> DataFrame:
    """Return each row once per matching condition, named in ``name_col``, using a single scan."""
    failed_checks = array(
        *[when(condition, name) for name, condition in conditions.items()]
    )
    return (
        df.filter(reduce(or_, conditions.values()))
        .withColumn(name_col, explode(failed_checks))
        .filter(col(name_col).isNotNull())
    )


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values of ``column`` with their ``row_count``.

    Nearly all values are distinct, so the shuffle partition count scales with the input size.
    Values are first counted per input partition, so a hot key's rows don't all go to one task.
    """
    values = df.filter(col(column).isNotNull()).select(
        col(column).cast("string").alias("key_value")
    )
    num_partitions = estimate_shuffle_partitions(values)
    return (
        values.withColumn("_origin", spark_partition_id())
        .repartition(num_partitions, "key_value", "_origin")
        .groupBy("key_value", "_origin")
        .count()
        .drop("_origin")
        .repartition(num_partitions, "key_value")
        .groupBy("key_value")
        .agg(coalesce_zero(F.sum("count")).alias("row_count"))
        .filter(col("row_count") > 1)
        .select(lit(column).alias("column_name"), "key_value", "row_count")
    )


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with the columns where its rows differ, using null-safe comparison.

    If ``conflicting_columns`` is empty, the rows are identical and can be safely deduplicated.
    """
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    differs = {
        name: F.min(struct(name)) != F.max(struct(name))
        for name in df.columns
        if name != key
    }
    return (
        join_skewed(df, duplicate_keys, [key], "left_semi")
        .groupBy(col(key).cast("string").alias("key_value"))
        .agg(
            count("*").alias("row_count"),
            failed_check_names(differs).alias("conflicting_columns"),
        )
    )


def find_null_values(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return the column name and row ``key`` for every null in ``columns``."""
    is_null = {name: col(name).isNull() for name in columns}
    return find_failing_rows(df, is_null, "_column").select(
        col("_column").alias("column_name"),
        col(key).cast("string").alias("failing_key"),
    )


def find_unexpected_values(
    df: DataFrame, accepted: Mapping[str, Sequence]
) -> DataFrame:
    """Return the distinct values outside each column's accepted set, with their ``row_count``."""
    is_invalid = {name: ~col(name).isin(*values) for name, values in accepted.items()}
    value = coalesce(
        *[when(col("_column") == name, col(name).cast("string")) for name in accepted]
    )
    return (
        find_failing_rows(df, is_invalid, "_column")
        .groupBy(col("_column").alias("column_name"), value.alias("bad_value"))
        .agg(count("*").alias("row_count"))
    )


def find_orphans(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str, key: str
) -> DataFrame:
    """Return the ``key`` and ``missing_value`` of each row whose foreign key matches no parent."""
    child_df = df.filter(col(column).isNotNull()).select(
        col(key).alias("failing_key"), col(column).alias("missing_value")
    )
    parent_keys = parent_df.select(col(parent_column).alias("missing_value")).distinct()
    return join_skewed(child_df, parent_keys, ["missing_value"], "left_anti").select(
        lit(column).alias("column_name"),
        col("failing_key").cast("string"),
        col("missing_value").cast("string"),
    )


@dataclass(frozen=True)
class DeclaredChecks:
    """Validates ``tables`` against ``constraints``, labelling each violation with its model."""

    tables: Mapping[str, DataFrame]
    constraints: Mapping[str, Constraints]

    def unique(self) -> DataFrame:
        """Return the duplicate keys in all tables."""
        violations = {
            model: find_duplicate_keys(self.tables[model], spec.key)
            for model, spec in self.constraints.items()
        }
        return union_labelled("model", violations)

    def not_null(self) -> DataFrame:
        """Return the nulls in all required columns."""
        violations = {
            model: find_null_values(self.tables[model], spec.required, spec.key)
            for model, spec in self.constraints.items()
            if spec.required
        }
        return union_labelled("model", violations)

    def accepted_values(self) -> DataFrame:
        """Return the values outside their column's accepted set."""
        violations = {
            model: find_unexpected_values(self.tables[model], spec.accepted)
            for model, spec in self.constraints.items()
            if spec.accepted
        }
        return union_labelled("model", violations)

    def relationships(self) -> DataFrame:
        """Return the rows that violate a foreign key constraint."""
        violations = {
            model: union_all(
                find_orphans(
                    self.tables[model],
                    column,
                    self.tables[parent],
                    parent_col,
                    spec.key,
                )
                for column, (parent, parent_col) in spec.parents.items()
            )
            for model, spec in self.constraints.items()
            if spec.parents
        }
        return union_labelled("model", violations)

    def failure_counts(self, failing_df: DataFrame | None = None) -> DataFrame:
        """Count violations per failing ``check_name``, matching the four check methods' row counts.

        Pass ``failing_df`` to reuse an existing :meth:`failing_values` result.
        """
        if failing_df is None:
            failing_df = self.failing_values()
        return failing_df.groupBy("check_name").agg(F.sum("failures").alias("failures"))

    def failing_values(self) -> DataFrame:
        """Return each failing ``check_name`` and ``value`` with its number of ``failures``.

        Uses one scan per table and no joins. Each row emits the values the checks need, which are
        grouped by check and value and evaluated on the group counts. A referenced parent key is
        checked for uniqueness in the foreign key check's groups, so it is shuffled only once.
        """
        checks = build_checks(self.constraints)
        values_by_model = defaultdict(list)
        shared_ids = {
            Check(
                "unique", *self.constraints[check.model].parents[check.column]
            ): check_id
            for check_id, check in enumerate(checks)
            if check.kind == "relationships"
        }
        for check_id, check in enumerate(checks):
            if check in shared_ids:
                continue
            for model, column, row_filter, is_parent in self._wanted_values(check):
                value = struct(
                    lit(check_id).alias("check"),
                    col(column).cast("string").alias("value"),
                    lit(is_parent).alias("is_parent"),
                )
                values_by_model[model].append(when(row_filter, value))
        value_counts = (
            union_all(
                self.tables[model].select(inline(array(*values)))
                for model, values in values_by_model.items()
            )
            .filter(col("check").isNotNull())
            .groupBy("check", "value")
            .agg(count("*").alias("rows"), count_if("is_parent").alias("parents"))
        )
        n_rows = col("rows")
        n_parents = col("parents")
        fails = {"unique": n_rows > 1, "relationships": n_parents == 0}
        failed_checks = [
            when(
                (col("check") == shared_ids.get(check, check_id))
                & (
                    n_parents > 1
                    if check in shared_ids
                    else fails.get(check.kind, lit(True))
                ),
                check.name,
            )
            for check_id, check in enumerate(checks)
        ]
        row_checks = [
            check.name
            for check in checks
            if check.kind in ("not_null", "relationships")
        ]
        failure_count = when(col("check_name").isin(row_checks), n_rows).otherwise(1)
        return (
            value_counts.withColumn("check_name", coalesce(*failed_checks))
            .filter(col("check_name").isNotNull())
            .select("check_name", "value", failure_count.alias("failures"))
        )

    def _wanted_values(self, check: Check) -> Iterator[tuple[str, str, Column, bool]]:
        """Yield ``(model, column, row_filter, is_parent)`` for each input that ``check`` needs."""
        spec = self.constraints[check.model]
        value = col(check.column)
        match check.kind:
            case "not_null":
                row_filter = value.isNull()
            case "accepted_values":
                row_filter = ~value.isin(*spec.accepted[check.column])
            case _:
                row_filter = value.isNotNull()
        yield check.model, check.column, row_filter, False
        if check.kind == "relationships":
            parent, parent_col = spec.parents[check.column]
            yield parent, parent_col, col(parent_col).isNotNull(), True
