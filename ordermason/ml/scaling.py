"""Log-transform and standardize long-tailed features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, log1p, stddev_samp, struct, when


def standardized_logs(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the z-score of ln(1 + x) for each column, or 0 for a constant column.

    Eagerly scans ``df`` once to compute the means and standard deviations.
    """
    log_cols = [log1p(name) for name in columns]
    stats = [
        struct(avg(c), when(F.min(c) < F.max(c), stddev_samp(c))) for c in log_cols
    ]
    return [
        ((c - mean) / stddev if stddev else lit(0.0)).alias(name)
        for name, c, (mean, stddev) in zip(columns, log_cols, df.agg(*stats).first())
    ]
