"""Check that micro-batch cost scales with the changed rows rather than the total state size."""

from datetime import date
from functools import partial

import pytest

from ordermason.ml.churn_model import train
from ordermason.ml.model_store import ModelStore
from ordermason.streaming.churn_alerts import ChurnRiskAlerts
from ordermason.streaming.drop_quality import DropQuality
from ordermason.streaming.order_events import LiveChurnScores, LiveFeatures, LiveRevenue
from tests.support import TODAY, days_ago, contractor, order, capture_stages

NUM_ORDERS = 20_000
NUM_CONTRACTORS = 1_000

JOBS = {
    "revenue": LiveRevenue,
    "features": partial(LiveFeatures, snapshot=TODAY),
    "scores": partial(LiveChurnScores, snapshot=TODAY),
    "alerts": partial(ChurnRiskAlerts, today=date(2024, 7, 1)),
    "drops": DropQuality,
}


@pytest.mark.parametrize("name", JOBS)
def test_single_row_batch_reads_under_ten_percent_of_state(
    spark, warehouse, deliver, name
):
    inputs = deliver(
        raw_orders=[
            order(f"O{n}", f"C{n % NUM_CONTRACTORS}", days_ago(n % 499))
            for n in range(NUM_ORDERS)
        ],
        raw_contractors=[contractor(f"C{n}") for n in range(NUM_CONTRACTORS)],
    )
    if name == "scores":
        ModelStore(warehouse).save(train(spark.range(0)), {})
    JOBS[name](warehouse, inputs).start().awaitTermination()

    deliver(raw_orders=[order("new", created="2024-07-01")])
    stages = capture_stages(
        spark, lambda: JOBS[name](warehouse, inputs).start().awaitTermination()
    )
    assert 0 < sum(stage.inputRecords() for stage in stages) < NUM_ORDERS / 10
