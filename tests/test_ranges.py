"""Check that range-partitioned operations match a single pass over all rows."""

from random import Random

import pytest
from pyspark.sql.functions import desc

from ordermason.functions.frames import create_literal_df
from ordermason.operators.as_of import as_of_join, ranged_as_of_join
from ordermason.operators.ranges import add_row_numbers
from ordermason.queries import models, models_sql, revenue, revenue_sql
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    settings,
)


@pytest.fixture(autouse=True, params=[3, 60])
def ranges(request, spark):
    with settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": str(request.param)}
    ):
        yield


def test_row_numbers_are_consecutive(spark):
    df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    numbered_df = add_row_numbers(df, [desc("value")], "rank")
    assert collect_sorted_rows(numbered_df) == [
        (value, 5000 - value) for value in range(5000)
    ]


@pytest.mark.parametrize("join", [as_of_join, ranged_as_of_join])
def test_as_of_join_matches_brute_force_lookup(spark, join):
    def create_int_df(rows: list[tuple], *columns: str):
        schema = ", ".join(f"{name} int" for name in columns)
        return create_literal_df(
            spark, [dict(zip(columns, row)) for row in rows], schema
        )

    def get_version_as_of(key: int, time: int) -> tuple:
        candidates = [
            (since, v) for k, since, v in versions if k == key and (since or 0) <= time
        ]
        return candidates[-1] if candidates else (None, None)

    rng = Random(0)
    key_times = [(key, time) for key in range(4) for time in range(40)]
    rows = rng.choices(key_times, k=150)
    starts = sorted(rng.sample(key_times, 20))
    versions = [
        (0, None, 7),
        *[(key, since, rng.choice([1, 2, None])) for key, since in starts],
    ]

    left_df = create_int_df(rows, "key", "time")
    right_df = create_int_df(versions, "key", "since", "value")
    joined_df = join(left_df, right_df, ["key"], at="time", since="since")
    assert_same_rows(
        joined_df.collect(), [(*row, *get_version_as_of(*row)) for row in rows]
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (models.contractor_plan_history, models_sql.CONTRACTOR_PLAN_HISTORY),
        (revenue.revenue_by_plan_at_order, revenue_sql.REVENUE_BY_PLAN_AT_ORDER),
    ],
    ids=["history", "revenue"],
)
def test_plan_periods_span_partition_boundaries(spark, folders, query, statement):
    _, expected = run_sql(statement, folders["awkward"])
    assert_same_rows(query(spark, folders["awkward"]).collect(), expected)
