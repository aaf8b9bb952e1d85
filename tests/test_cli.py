"""Tests that every CLI command runs and that its exit code reflects whether checks passed."""

import pytest

from ordermason.cli import EXIT_CHECKS_FAILED, COMMANDS, main
from ordermason.schemas import FEED_COLUMNS
from tests.awkward import EDGE_CASE_BRANCH_FILES
from tests.support import contractor, item, order, write_csv_file, write_text_files

AS_OF_ARGS = ["--as-of", "2024-06-30"]
NOW_ARGS = ["--now", "2024-06-30T23:59:59"]


@pytest.fixture
def run(spark, tmp_path):
    yield lambda *args: main(["--root", str(tmp_path), *args])
    for namespace in spark.catalog.listDatabases("dev_*|prod_*"):
        spark.sql(f"DROP NAMESPACE {namespace.name} CASCADE")


def test_valid_daily_load_is_published_to_selected_environment(spark, run, tmp_path):
    for feed, row in zip(FEED_COLUMNS, (order(), contractor(), item())):
        write_csv_file(
            tmp_path / "prod/drops" / feed / "day.csv", FEED_COLUMNS[feed], [row]
        )

    assert run("--env", "PROD", "ingest") == 0
    assert run("--env", "PROD", "daily", *AS_OF_ARGS) == 0
    assert run("--env", "PROD", "update", "--as-of", "2024-07-01") == 0
    assert run("--env", "PROD", "freshness") == 0
    assert spark.table("prod_marts.fct_orders").count() == 1
    assert run("--env", "PROD", "withdraw", "today") == 0
    assert spark.table("prod_marts.fct_orders").count() == 0
    assert not (tmp_path / "dev").exists()


def test_remaining_commands_run_against_shared_warehouse(spark, run, folders, tmp_path):
    branch_dir = write_text_files(tmp_path / "branches", EDGE_CASE_BRANCH_FILES)
    commands = {
        "refresh-fact": ["--loaded-before", "2024-06-01"],
        "build-marts": AS_OF_ARGS,
        "merge-order-changes": [],
        "merge-contractor-updates": [],
        "rejects": [],
        "quality-gate": NOW_ARGS,
        "quarantine": NOW_ARGS,
        "publish-sound": NOW_ARGS,
        "freshness": ["--now", "2030-01-01"],
        "import-features": [],
        "features": AS_OF_ARGS,
        "backfill": ["2024-06-01", "2024-06-08"],
        "training-set": AS_OF_ARGS,
        "tune": AS_OF_ARGS,
        "train": AS_OF_ARGS,
        "score": AS_OF_ARGS,
        "notify": NOW_ARGS,
        "stream": ["churn_risk_alerts", *AS_OF_ARGS],
        "query": ["mrr_trend", *AS_OF_ARGS, "--export"],
        "sql": [
            "FROM dev_staging.stg_orders JOIN dev_marts.contractors USING (contractor_id)"
        ],
        "crawl": [branch_dir],
        "load-raw": [branch_dir],
        "combine-branches": [branch_dir, "orders"],
        "ingest-branches": [branch_dir],
    }
    assert set(commands) == set(COMMANDS) - {"ingest", "daily", "update", "withdraw"}

    input_args = ["--inputs", folders["awkward"]]
    exit_codes = {
        name: run(*input_args, name, *options) for name, options in commands.items()
    }
    expected_failures = dict.fromkeys(["quality-gate", "freshness"], EXIT_CHECKS_FAILED)
    assert exit_codes == dict.fromkeys(commands, 0) | expected_failures
    assert list(tmp_path.glob("dev/results/mrr_trend/*/*.csv"))
    assert not spark.table("dev_serving.latest_features").isEmpty()


def test_unknown_environment_is_rejected(run):
    with pytest.raises(SystemExit, match="2"):
        run("--env", "staging", "ingest")
