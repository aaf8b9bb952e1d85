"""Detect feature drift between the training and scoring populations."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    length,
    lit,
    log,
    map_from_arrays,
    when,
)

from ordermason.ml.churn_model import CATEGORIES, LONG_TAILED_FEATURES

# Conventional thresholds for the population stability index (PSI).
PSI_SHIFT_THRESHOLD = 0.1
PSI_DRIFT_THRESHOLD = 0.25


def feature_drift(
    features: DataFrame, training_date: date, scoring_date: date
) -> DataFrame:
    """Compute the PSI and drift ``status`` of each model feature between two snapshots.

    Each snapshot covers the contractors signed up by that date. Numeric features use bins that
    double in width, which suits their long tails and avoids a pass to compute quantiles. Each bin
    count is smoothed by adding 0.5, so the PSI stays finite if a bin is empty in either snapshot.
    """
    bins = {name: col(name) for name in CATEGORIES}
    for name in LONG_TAILED_FEATURES:
        bins[name] = length(F.bin(floor(name).try_cast("bigint") + 1)).cast("string")
    bin_by_feature = map_from_arrays(lit(list(bins)), array(*bins.values()))

    def bin_share(snapshot_date: date) -> Column:
        smoothed_count = count_if(col("event_time") == snapshot_date) + 0.5
        return smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("feature")
        )

    before, after = col("before"), col("after")
    psi = F.round(F.sum((after - before) * log(after / before)), 6)
    status = (
        when(psi > PSI_DRIFT_THRESHOLD, "drifted")
        .when(psi > PSI_SHIFT_THRESHOLD, "shifting")
        .otherwise("stable")
    )
    return (
        features.filter(col("event_time").isin(training_date, scoring_date))
        .filter(col("days_on_platform") >= 0)
        .select("event_time", explode(bin_by_feature).alias("feature", "band"))
        .groupBy("feature", "band")
        .agg(
            bin_share(training_date).alias("before"),
            bin_share(scoring_date).alias("after"),
        )
        .groupBy("feature")
        .agg(
            count("*").alias("bands"),
            psi.alias("stability_index"),
            status.alias("status"),
        )
    )
