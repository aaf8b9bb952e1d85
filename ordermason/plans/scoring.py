"""Train, tune and apply the churn model."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from ordermason.domain import CHURN_DAYS
from ordermason.functions.frames import create_literal_df
from ordermason.ml import tuning
from ordermason.ml.churn_model import score, train
from ordermason.ml.evaluation import measure
from ordermason.ml.model_store import ModelStore
from ordermason.operators.labels import labelled_features
from ordermason.operators.ranges import add_row_numbers
from ordermason.plans.features import compute_features
from ordermason.session import cached, materialize
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse

_TRIAL_SCHEMA = (
    "candidate string, trained_through date, tested_on date, examples bigint, churn_rate double, "
    "roc_auc double, brier_score double, log_loss double, mean_log_loss double, is_best boolean"
)


def matured_snapshot_dates(as_of: date, count: int) -> list[date]:
    """Return ``count`` dates 13 weeks apart, up to the latest with mature labels on ``as_of``."""
    latest_date = as_of - timedelta(days=CHURN_DAYS)
    return [
        latest_date + timedelta(weeks=13 * offset) for offset in range(1 - count, 1)
    ]


def build_labelled_examples(
    inputs: Inputs, dates: Sequence[date], observed_through: date
) -> DataFrame:
    """Build labelled examples for the snapshot ``dates`` whose labels have matured."""
    return labelled_features(
        inputs.current_contractors(), inputs.orders(), dates, observed_through
    )


def train_model(
    warehouse: Warehouse, inputs: Inputs, train_date: date, observed_through: date
) -> int:
    """Train on one snapshot, save the result as the current model, and return its version."""
    model = train(
        materialize(build_labelled_examples(inputs, [train_date], observed_through))
    )
    return ModelStore(warehouse).save(model, {"trained_through": train_date})


def train_and_test_model(
    warehouse: Warehouse,
    inputs: Inputs,
    train_date: date,
    test_date: date,
    observed_through: date,
) -> DataFrame:
    """Train as in :func:`train_model`, also saving evaluation metrics from a later snapshot.

    Returns the test examples with their true labels and predicted probabilities.
    """
    if train_date + timedelta(days=CHURN_DAYS) > test_date:
        raise ValueError(
            f"The labels of {train_date} reach past {test_date} and leak its future."
        )
    examples = materialize(
        build_labelled_examples(inputs, [train_date, test_date], observed_through)
    )
    model = train(examples.filter(col("event_time") == train_date))
    predictions = score(model, examples.filter(col("event_time") == test_date))
    metadata = {
        "trained_through": train_date,
        "tested_on": test_date,
        **measure(predictions),
    }
    ModelStore(warehouse).save(model, metadata)
    return predictions.select("record_id", "churned", "churn_probability")


def tune_model(
    warehouse: Warehouse,
    inputs: Inputs,
    dates: Sequence[date],
    observed_through: date,
    candidates: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Evaluate candidates on time-based splits, then refit the best on all ``dates`` and save it.

    Returns one row per candidate and split.
    """
    candidates = candidates or tuning.default_candidates()
    examples = materialize(build_labelled_examples(inputs, dates, observed_through))
    trials = tuning.evaluate_candidates(examples, candidates)
    losses = tuning.mean_log_losses(trials)
    best = min(losses, key=losses.get)
    for trial in trials:
        trial.update(
            mean_log_loss=losses[trial["candidate"]], is_best=trial["candidate"] == best
        )
    model = train(examples, candidates[best])
    ModelStore(warehouse).save(model, {"candidate": best, "trials": trials})
    return create_literal_df(warehouse.spark, trials, _TRIAL_SCHEMA)


def score_contractors(
    warehouse: Warehouse, inputs: Inputs, snapshot: date
) -> DataFrame:
    """Score all contractors with the current model and rank them by 90-day spend at risk.

    Overwrites the scores for the ``snapshot`` date in ``curated.churn_scores`` and returns them.
    """
    scored = score(
        ModelStore(warehouse).load(), compute_features(inputs, snapshot)
    ).select(
        "record_id",
        "days_since_last_order",
        "spend_l90d",
        "churn_probability",
        (col("churn_probability") * col("spend_l90d")).alias("spend_at_risk"),
    )
    # Cache because a global sort reads its input twice, first to sample the partition bounds.
    with cached(scored):
        ranked = add_row_numbers(
            scored, [desc("spend_at_risk"), "record_id"], "risk_rank"
        )
    scores_table = warehouse.snapshots("curated", "churn_scores", "snapshot_date")
    scores_table.write(ranked.withColumn("snapshot_date", lit(snapshot)))
    return (
        scores_table.read()
        .filter(col("snapshot_date") == snapshot)
        .drop("snapshot_date")
    )
