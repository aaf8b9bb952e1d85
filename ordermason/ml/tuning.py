"""Compare churn models on time-based train/test splits to avoid data leakage."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import product
from statistics import fmean

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermason.domain import CHURN_DAYS
from ordermason.ml.churn_model import logistic_regression, build_feature_pipeline, score
from ordermason.ml.evaluation import measure
from ordermason.session import cached, run_concurrently


def default_candidates() -> dict[str, Estimator]:
    """Return logistic regressions at two penalty strengths and random forests at two depths."""
    return {
        **{
            f"logistic_penalty_{penalty}": logistic_regression(penalty)
            for penalty in (0.001, 0.1)
        },
        **{
            f"forest_depth_{depth}": RandomForestClassifier(
                labelCol="churned",
                numTrees=30,
                maxDepth=depth,
                minInstancesPerNode=10,
                seed=0,
            )
            for depth in (4, 7)
        },
    }


def time_splits(dates: Sequence[date]) -> list[tuple[date, date]]:
    """Return (train end, test date) pairs where all training labels are known by the test date."""
    splits = []
    for test_date in sorted(dates):
        if train_dates := [
            day for day in dates if day + timedelta(days=CHURN_DAYS) <= test_date
        ]:
            splits.append((max(train_dates), test_date))
    return splits


def evaluate_candidates(
    examples: DataFrame, candidates: Mapping[str, Estimator]
) -> list[dict]:
    """Return test metrics for every candidate on every time split of the stored ``examples``."""
    snapshot = col("event_time")
    splits = time_splits(
        [day for (day,) in examples.select(snapshot).distinct().collect()]
    )
    if not splits:
        raise ValueError(
            f"Tuning needs examples from snapshots at least {CHURN_DAYS} days apart."
        )

    prepared = (
        build_feature_pipeline()
        .transform(examples)
        .select(snapshot, "features", "churned")
    )

    def run_trial(config: tuple[str, tuple[date, date]]) -> dict:
        name, (train_end, test_date) = config
        model = candidates[name].copy().fit(prepared.filter(snapshot <= train_end))
        return {
            "candidate": name,
            "trained_through": train_end,
            "tested_on": test_date,
            **measure(score(model, prepared.filter(snapshot == test_date))),
        }

    with cached(prepared):
        trials = run_concurrently(
            examples.sparkSession, run_trial, product(candidates, splits)
        )
    return list(trials.values())


def mean_log_losses(trials: Sequence[Mapping]) -> dict[str, float]:
    """Average each candidate's log loss across splits. Log loss rewards calibration and ranking."""
    return {
        name: fmean(trial["log_loss"] for trial in trials if trial["candidate"] == name)
        for name in dict.fromkeys(trial["candidate"] for trial in trials)
    }
