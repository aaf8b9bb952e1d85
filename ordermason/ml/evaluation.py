"""Evaluate predicted churn probabilities against observed labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
)

from ordermason.operators.ranges import assign_range_partitions


def measure(predictions: DataFrame) -> dict:
    """Compute the example count, churn rate, ROC AUC, Brier score and log loss.

    The AUC is exact, with ties counted as half, and is ``None`` unless both classes are present.
    Probabilities are ranked within range partitions, so the global window sees only one row per
    partition.
    """
    churned = col("churned")
    probability = col("churn_probability")
    error = F.abs(churned - probability)
    stats_by_probability = predictions.groupBy(probability).agg(
        F.sum(churned).alias("lost"),
        F.sum(1 - churned).alias("kept"),
        F.sum(error * error).alias("squared_error"),
        F.sum(-log(greatest(1 - error, lit(1e-15)))).alias("surprise"),
    )
    n_pos, n_neg = col("lost"), col("kept")
    n_examples = F.sum(n_pos + n_neg)
    n_neg_below = (
        F.sum(n_neg).over(Window.partitionBy("_range").orderBy("_id")) - n_neg / 2
    )
    sum_cols = ["lost", "kept", "squared_error", "surprise", "wins"]
    range_totals = (
        assign_range_partitions(stats_by_probability, [probability])
        .withColumn("wins", n_pos * n_neg_below)
        .groupBy("_range")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )
    n_neg_in_lower_ranges = F.sum(n_neg).over(Window.orderBy("_range")) - n_neg
    n_pairs = F.sum(n_pos).cast("double") * F.sum(n_neg)
    concordant_pairs = col("wins") + n_pos.cast("double") * n_neg_in_lower_ranges
    metrics = range_totals.withColumn("wins", concordant_pairs).agg(
        n_examples.alias("examples"),
        (F.sum(n_pos) / n_examples).alias("churn_rate"),
        try_divide(F.sum("wins"), n_pairs).alias("roc_auc"),
        (F.sum("squared_error") / n_examples).alias("brier_score"),
        (F.sum("surprise") / n_examples).alias("log_loss"),
    )
    return metrics.first().asDict()


def compute_calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return the predicted and observed churn rate per probability bin, highest risk first.

    ``share_called`` and ``share_caught`` form a cumulative gains curve: the share of all
    contractors and of all churners, respectively, that fall in this bin or a higher one.
    """
    bin_index = least(floor(col("churn_probability") * num_bins), lit(num_bins - 1))
    risk_window = Window.orderBy(desc("from_probability"))
    total_window = risk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_shares = {
        name: try_divide(
            F.sum(count_col).over(risk_window), F.sum(count_col).over(total_window)
        )
        for name, count_col in (
            ("share_called", "contractors"),
            ("share_caught", "churned"),
        )
    }
    return (
        predictions.groupBy((bin_index / num_bins).alias("from_probability"))
        .agg(
            count("*").alias("contractors"),
            F.sum("churned").alias("churned"),
            avg("churn_probability").alias("predicted_rate"),
            avg("churned").alias("observed_rate"),
        )
        .withColumns(cumulative_shares)
        .orderBy(desc("from_probability"))
    )
