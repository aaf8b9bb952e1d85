"""Source freshness checks and detection of historical load gaps."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lag,
    lit,
    min_by,
    unix_micros,
    unix_seconds,
    when,
)

from ordermason.functions.frames import union_labelled

# Warning and error thresholds, in hours since a feed's last load.
WARN_HOURS = 24
ERROR_HOURS = 48

_MICROS_PER_HOUR = 3_600_000_000


def check_source_freshness(
    feeds: Mapping[str, DataFrame],
    now: datetime,
    loaded_at_col: str = "loaded_at",
    warn_hours: int = WARN_HOURS,
    error_hours: int = ERROR_HOURS,
) -> DataFrame:
    """Return the age and status of each feed's latest load; empty feeds get status ``error``."""
    latest_loads = {
        feed: df.agg(F.max(loaded_at_col).alias("last_loaded_at"))
        for feed, df in feeds.items()
    }
    age_hours = _hours_between(col("last_loaded_at"), lit(now))
    return union_labelled("feed", latest_loads).withColumns(
        {
            "age_hours": age_hours,
            "status": _freshness_status(age_hours, warn_hours, error_hours),
        }
    )


def find_load_gaps(
    feeds: Mapping[str, DataFrame],
    warn_hours: int = WARN_HOURS,
    error_hours: int = ERROR_HOURS,
) -> DataFrame:
    """Return load gaps longer than ``warn_hours``, each with the row count of the next load."""
    loads = union_labelled(
        "feed", {feed: df.groupBy("loaded_at").count() for feed, df in feeds.items()}
    )
    # A gap longer than warn_hours cannot fit within a bucket of that width, so only the first and
    # last load of each bucket are needed, regardless of the number of loads.
    time_bucket = floor(unix_seconds("loaded_at") / (warn_hours * 3600))
    bucket_bounds = loads.groupBy("feed", time_bucket).agg(
        F.min("loaded_at").alias("next_load"),
        min_by("count", "loaded_at").alias("rows_in_next_load"),
        F.max("loaded_at").alias("last_load"),
    )
    previous_load = lag("last_load").over(
        Window.partitionBy("feed").orderBy("next_load")
    )
    gap_hours = _hours_between(col("previous_load"), col("next_load"))
    return (
        bucket_bounds.withColumn("previous_load", previous_load)
        .filter(gap_hours > warn_hours)
        .select(
            "feed",
            "previous_load",
            "next_load",
            gap_hours.alias("gap_hours"),
            _freshness_status(gap_hours, warn_hours, error_hours).alias("status"),
            "rows_in_next_load",
        )
    )


def _hours_between(start: Column, end: Column) -> Column:
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_HOUR


def _freshness_status(hours: Column, warn_hours: int, error_hours: int) -> Column:
    return (
        when(hours <= warn_hours, "pass")
        .when(hours <= error_hours, "warn")
        .otherwise("error")
    )
