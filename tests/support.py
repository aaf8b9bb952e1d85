"""Build small input tables and compare results. All IDs, names and log lines are synthetic."""

import csv
import inspect
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ordermason.schemas import INPUT_SCHEMAS

TODAY = date(2024, 6, 30)

# Without this, AQE coalesces a small table into one partition, leaving partition boundaries untested.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class InjectedFailure(Exception):
    """Raised to simulate a job failure at a chosen point."""


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def days_ago(days: int) -> str:
    """Return the raw timestamp string for noon, ``days`` days before ``TODAY``."""
    return f"{TODAY - timedelta(days=days)} 12:00:00"


def order(
    order_id="O1",
    contractor="C1",
    created="2024-06-30 12:00:00",
    status="completed",
    amount="10.00",
    loaded="2024-07-01 06:30",
) -> tuple:
    return order_id, contractor, created, status, amount, at(loaded)


def item(
    order_id="O1",
    quantity="1",
    price="10.00",
    product="P1",
    item_id="I1",
    loaded="2024-07-01 06:30",
) -> tuple:
    return item_id, order_id, product, quantity, price, at(loaded)


def contractor(
    contractor_id="C1",
    plan="starter",
    region="West",
    name="Test Builders",
    signed_up="2023-01-01",
    loaded="2024-07-01 06:30",
) -> tuple:
    return contractor_id, name, region, plan, signed_up, at(loaded)


def order_change(change_id: int, changed_at: str, **fields) -> tuple:
    return change_id, *order(loaded=changed_at, **fields)


def contractor_update(update_id: int, updated_at: str, **fields) -> tuple:
    return update_id, *contractor(loaded=updated_at, **fields)


def to_line_rows(files: dict[str, Sequence[str]]) -> list[tuple]:
    return [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Append a Parquet file to each given table in ``folder``; create other missing tables empty."""
    for name, ddl in INPUT_SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            fields = [column.split() for column in ddl.split(",")]
            schema = pa.schema(
                [(column, _ARROW_TYPES[dtype]) for column, dtype in fields]
            )
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name, [])
            ]
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write, then rename, so a running stream never reads a partial file.
            pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_draft")
            (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4()}.parquet")
    return str(folder)


def corrupt_input_files(inputs, *tables: str) -> None:
    """Corrupt the existing files of ``tables`` so that any job that reads one fails."""
    for table in tables:
        for path in local(inputs.path(table)).glob("*.parquet"):
            path.write_text("spoilt on purpose")


def write_text_files(folder: Path, files: dict[str, Sequence[str]]) -> str:
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def local(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def write_csv_file(path: Path, header: Sequence[str], rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *(row[: len(header)] for row in rows)])


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = local(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given columns, in a deterministic order with nulls last."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Return a dict mapping a unique ``key`` to one column's value, or to a tuple of several."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for doubles."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_sql_executions(spark, action: Callable[[], object]) -> list:
    """Return the SQL executions triggered by ``action``, including writes and micro-batches."""
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark._jsc.sc().listenerBus()

    def get_next_execution_id() -> int:
        spark.range(0).collect()
        bus.waitUntilEmpty()
        return store.executionsList().last().executionId() + 1

    first_id = get_next_execution_id()
    action()
    executions = map(store.execution, range(first_id, get_next_execution_id()))
    return [execution.get() for execution in executions if execution.isDefined()]


def capture_stages(spark, action: Callable[[], object]) -> list:
    """Return the status data for the last attempt of each stage that ``action`` runs."""
    id_lists = (
        execution.stages().mkString(" ")
        for execution in capture_sql_executions(spark, action)
    )
    stage_ids = {int(stage_id) for id_list in id_lists for stage_id in id_list.split()}
    return [
        spark._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
    ]


def capture_plan_nodes(spark, action: Callable[[], object]) -> list[str]:
    """Return the description of each node in the final physical plans that ``action`` runs."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = [
        store.planGraph(execution.executionId()).allNodes()
        for execution in capture_sql_executions(spark, action)
    ]
    return [plan.apply(index).desc() for plan in plans for index in range(plan.size())]


def filter_file_scans(plan_nodes: Iterable[str], folder: str) -> list[str]:
    """Return the nodes from :func:`capture_plan_nodes` that scan files under ``folder``."""
    return [
        node for node in plan_nodes if node.startswith("FileScan") and folder in node
    ]


def run_cases_concurrently(
    request, test: Callable, run_case: Callable
) -> Iterator[dict]:
    """Yield a dict of ``run_case`` futures, one per selected case of a parametrised ``test``.

    For use in fixtures. Query planning dominates on small tables, so cases run concurrently.
    """
    param_names = list(inspect.signature(run_case).parameters)
    selected_params = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    cases = [tuple(params[name] for name in param_names) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@contextmanager
def stopping_at(owner, method: str, call: int = 1):
    """Inject a failure at call number ``call`` of ``owner.method`` and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise InjectedFailure("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float | None) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)
