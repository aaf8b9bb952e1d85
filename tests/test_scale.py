"""Test that query plans scale: scans are pruned and hot keys do not cause shuffle skew."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermason.functions.dates import weekly_dates
from ordermason.functions.frames import union_all
from ordermason.operators import changes, labels, marts, plan_history, revenue
from ordermason.operators.alarms import failure_periods
from ordermason.plans.facts import store_fact
from ordermason.plans.features import compute_features
from ordermason.queries.index import QUERIES
from ordermason.schemas import INPUT_SCHEMAS
from ordermason.session import materialize, scratch_folder
from ordermason.sources.buckets import BucketedTable
from ordermason.sources.inputs import Inputs
from ordermason.streaming.order_events import compute_daily_deltas
from tests.support import TODAY, get_executed_plan, run_cases_concurrently, settings

NUM_ROWS = 60_000

# Scale Spark's thresholds down to the test data size so that it plans as it would on a cluster.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.files.minPartitionNum": "8",
}

REPORTS = (
    *(
        "accepted_value_checks",
        "activity_status_transitions",
        "amount_variance_by_contractor",
    ),
    *(
        "churn_labels",
        "cohort_retention_matrix",
        "fact_error_suite",
        "fact_warning_suite",
    ),
    *("job_run_summary", "lapsed_contractors", "mrr_movements", "mrr_trend"),
    *(
        "net_revenue_retention",
        "order_value_quantiles",
        "regional_aov",
        "relationship_checks",
    ),
    *(
        "repeated_key_conflicts",
        "retention_flags",
        "revenue_by_segment",
        "top_products_by_region",
    ),
    *("unique_key_checks", "unit_price_outliers", "weekly_volume_spike"),
)


def plan_periods(inputs: Inputs, edited_at: str = "updated_at") -> DataFrame:
    raw_edits_df = inputs.table("contractor_updates").withColumn(
        "updated_at", expr(edited_at)
    )
    edits_df = changes.clean_contractor_edits(raw_edits_df)
    return plan_history.plan_history(inputs.current_contractors(), edits_df)


def union_orders_and_events(inputs: Inputs) -> DataFrame:
    events_df = inputs.orders(
        ["loaded_at AS changed_at", "xxhash64(loaded_at) AS change_id"]
    )
    return union_all([inputs.orders(), events_df])


def state_lookup(inputs: Inputs) -> DataFrame:
    # A key's files are colocated, and at this size they would all fit in one input split.
    spark = inputs.spark.newSession()
    for key, value in {
        **CLUSTER_LIKE_CONF,
        "spark.sql.files.maxPartitionBytes": "1m",
    }.items():
        spark.conf.set(key, value)
    table = BucketedTable(spark, scratch_folder(spark), key=["order_id"])
    orders_df = inputs.orders().select("order_id", "total_amount")
    order_ids_df = table.replace(orders_df).select("order_id")
    table.upsert(orders_df.filter("order_id LIKE 'O1%'"))
    return table.read(matching=order_ids_df.distinct())


# The jobs' transformations are tested directly because the jobs' own plans end in a write.
JOB_TRANSFORMS = {
    "fact": Inputs.fact,
    "metrics": lambda inputs: inputs.models(TODAY)["mart_contractor_metrics"],
    "features": lambda inputs: compute_features(inputs, TODAY),
    "backfill": lambda inputs: compute_features(inputs, *weekly_dates(TODAY, 3)),
    "training_set": lambda inputs: labels.training_set(
        inputs.table("label_requests"),
        inputs.table("feature_history"),
        inputs.orders(),
        TODAY,
    ),
    "plan_history": plan_periods,
    "burst_of_edits": lambda inputs: plan_periods(
        inputs, "timestamp_micros(update_id)"
    ),
    "plan_at_order": lambda inputs: plan_history.revenue_by_plan_at_order(
        inputs.orders(), materialize(plan_periods(inputs))
    ),
    "failures": lambda inputs: failure_periods(inputs.table("job_logs")),
    "stream_orders": lambda inputs: changes.get_current_orders(
        union_orders_and_events(inputs)
    ),
    "stream_days": lambda inputs: compute_daily_deltas(
        union_orders_and_events(inputs), inputs.orders()
    ),
    "stream_state": state_lookup,
}


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory) -> Inputs:
    """Generate skewed tables in which one value of each key accounts for a third of the rows."""

    def skewed_key_expr(prefix: str, cardinality: int) -> str:
        is_hot = f"pmod(hash(id, '{prefix}'), 3) = 0"
        return f"concat('{prefix}', if({is_hot}, 0, pmod(hash(id), {cardinality})))"

    timestamp = f"timestamp_seconds(1719791999 - id * {500 * 86400 // NUM_ROWS})"
    plan_type = "elt(int(id % 7 % 3) + 1, 'starter', 'professional', 'enterprise')"
    contractor_id = skewed_key_expr("C", 5000)
    order_id = skewed_key_expr("O", NUM_ROWS)
    price = "string(pmod(hash(id, 1), 99999) + 1)"
    contractor_exprs = [
        contractor_id,
        "string(id)",
        "string(id % 50)",
        plan_type,
        "'2023-01-01'",
        timestamp,
    ]
    line_id = "if(id % 3 = 0, 0, id)"
    exprs_by_table = {
        "raw_orders": [
            order_id,
            contractor_id,
            f"string({timestamp})",
            "'completed'",
            price,
            timestamp,
        ],
        "raw_order_items": [
            skewed_key_expr("I", NUM_ROWS),
            order_id,
            skewed_key_expr("P", 2000),
            "'1'",
            price,
            timestamp,
        ],
        "raw_contractors": contractor_exprs,
        "contractor_updates": ["id", *contractor_exprs],
        "feature_history": [
            contractor_id,
            f"date({timestamp})",
            "id",
            plan_type,
            "''",
            *["id"] * 4,
            "1d",
        ],
        "label_requests": [
            "id",
            contractor_id,
            f"if(id % 2 = 0, DATE '2024-01-01', date({timestamp}))",
        ],
        "job_logs": [
            line_id,
            f"timestamp_seconds({line_id})",
            "'job'",
            f"{line_id} DIV 9",
            "'ok'",
        ],
        "job_metrics": [f"{line_id} DIV 9", timestamp, "'job'", "id"],
    }
    inputs = Inputs(spark, tmp_path_factory.mktemp("skewed"))
    for table, exprs in exprs_by_table.items():
        column_names = [column.split()[0] for column in INPUT_SCHEMAS[table].split(",")]
        df = spark.range(NUM_ROWS).repartition(8).selectExpr(*exprs).toDF(*column_names)
        df.write.parquet(inputs.path(table))
    return inputs


def get_shuffle_bytes_per_task(node) -> list[list[int]]:
    """Return the bytes read per task for each shuffle under a node of an executed plan."""
    if node.nodeName() == "AQEShuffleRead":
        partition_specs = node.partitionSpecs()
        sizes = [
            partition_specs.apply(index).dataSize()
            for index in range(partition_specs.size())
        ]
        task_bytes = [size if isinstance(size, int) else size.get() for size in sizes]
        return [task_bytes, *get_shuffle_bytes_per_task(node.child().plan())]
    if node.nodeName() == "ShuffleQueryStage":
        return [
            list(node.mapStats().get().bytesByPartitionId()),
            *get_shuffle_bytes_per_task(node.plan()),
        ]
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_bytes_per_task(node.plan())
    children = [node.children().apply(index) for index in range(node.children().size())]
    return [
        task_bytes
        for child in children
        for task_bytes in get_shuffle_bytes_per_task(child)
    ]


def measure_max_shuffle_share(df: DataFrame) -> float:
    """Execute ``df`` and return the highest fraction of any large shuffle read by a single task."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    shuffles = get_shuffle_bytes_per_task(execution.executedPlan().executedPlan())
    # The narrowest shuffled row is 20 bytes, so a hot key always exceeds this threshold.
    large_shuffles = [
        task_bytes for task_bytes in shuffles if max(task_bytes) > 20 * NUM_ROWS / 4
    ]
    return max(
        (max(task_bytes) / sum(task_bytes) for task_bytes in large_shuffles), default=0
    )


@pytest.fixture(scope="class")
def shares(request, spark, skewed):
    def run_case(name: str) -> float:
        if name in JOB_TRANSFORMS:
            return measure_max_shuffle_share(JOB_TRANSFORMS[name](skewed))
        return measure_max_shuffle_share(QUERIES[name](spark, skewed.folder))

    with settings(spark, CLUSTER_LIKE_CONF):
        yield from run_cases_concurrently(
            request, TestHotKeys.test_no_task_gets_a_hot_key_whole, run_case
        )


class TestHotKeys:
    @pytest.mark.parametrize("name", [*JOB_TRANSFORMS, *REPORTS])
    def test_no_task_gets_a_hot_key_whole(self, shares, name):
        assert shares[name,].result() < 0.15

    def test_naive_join_to_aggregate_is_skewed(self, shares, skewed):
        naive_join_df = skewed.orders().join(
            marts.order_item_totals(skewed.items()), "order_id", "left"
        )
        assert measure_max_shuffle_share(naive_join_df) > 0.3


def test_report_prunes_columns_and_pushes_down_filters(spark, folders):
    plan = get_executed_plan(QUERIES["unit_price_outliers"](spark, folders["typical"]))
    assert (
        "PushedFilters: [IsNotNull(item_id), IsNotNull(order_id), IsNotNull(product_id)]"
        in plan
    )
    assert "loaded_at" not in plan


def test_string_columns_are_cast_once_across_filters(spark, folders):
    plan = get_executed_plan(QUERIES["mrr_trend"](spark, folders["typical"]))
    assert plan.count("try_cast(created_at") == plan.count("try_cast(total_amount") == 1


@pytest.mark.parametrize(
    "name",
    [
        *(
            "regional_aov",
            "top_products_by_region",
            "order_value_quantiles",
            "unique_key_checks",
        ),
        *(
            "amount_variance_by_contractor",
            "relationship_checks",
            "accepted_value_checks",
        ),
    ],
)
def test_order_scans_prune_created_at_when_unused(spark, folders, name):
    plan = get_executed_plan(QUERIES[name](spark, folders["typical"]))
    scans = re.findall(r"ReadSchema: \S*total_amount", plan)
    # The accepted-value checks cover the activity status, which depends on order dates.
    expected_created_at_scans = int(name == "accepted_value_checks")
    assert (
        scans
        and sum("created_at" in scan for scan in scans) == expected_created_at_scans
    )


def test_metrics_mart_scans_orders_once(spark, folders):
    mart_df = Inputs(spark, folders["typical"]).models(TODAY)["mart_contractor_metrics"]
    assert get_executed_plan(mart_df).count("raw_orders.parquet") == 1


def test_loaded_at_filter_is_pushed_down_through_staging(spark, folders):
    orders_df = Inputs(spark, folders["typical"]).orders(keep=["loaded_at"])
    newly_loaded_df = orders_df.filter(orders_df.loaded_at > date(2024, 6, 1))
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThan\(loaded_at",
        get_executed_plan(newly_loaded_df),
    )


def test_report_on_fact_table_prunes_month_partitions(spark, warehouse, folders):
    inputs = Inputs(spark, folders["typical"])
    store_fact(warehouse, inputs.orders(), inputs.items())
    trend_df = revenue.mrr_trend(
        marts.fact_as_orders(warehouse.read("marts", "fct_orders")), TODAY
    )

    assert re.search(
        r"PartitionFilters: \[[^]]*created_month#\d+ >= 2024-01-01",
        get_executed_plan(trend_df),
    )
    assert trend_df.collect() == revenue.mrr_trend(inputs.orders(), TODAY).collect()
