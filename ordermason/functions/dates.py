"""Date arithmetic for job parameters and the date columns derived from them."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import date_format, datediff, explode, expr, lit, sequence


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_ends(as_of: date, count: int) -> list[date]:
    """Return the last ``count`` month-end dates on or before ``as_of``, oldest first."""
    next_day = as_of + timedelta(days=1)
    return [
        month_start(next_day, offset) - timedelta(days=1)
        for offset in range(1 - count, 1)
    ]


def week_start(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - timedelta(days=day.weekday())


def weekly_dates(end_date: date, count: int) -> list[date]:
    """Return ``count`` dates at weekly intervals ending on ``end_date``, oldest first."""
    return [end_date + timedelta(weeks=offset) for offset in range(1 - count, 1)]


def end_of_day(day: date) -> datetime:
    """Return 23:59:59 UTC on ``day``."""
    return datetime.combine(day, time(23, 59, 59), timezone.utc)


def midnight_after(day: date, day_offset: int = 0) -> datetime:
    """Return 00:00 UTC on the day after ``day``, shifted by ``day_offset`` days."""
    return datetime.combine(day + timedelta(days=day_offset + 1), time(), timezone.utc)


def days_until(as_of: date, date_col: Column | str) -> Column:
    """Return the calendar days from ``date_col`` to ``as_of``, negative for later dates."""
    return datediff(lit(as_of), date_col)


def month_label(date_col: Column | str) -> Column:
    """Format ``date_col`` as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def build_date_spine(
    spark: SparkSession, name: str, start: date, end: date, step: str
) -> DataFrame:
    """Build a date spine in column ``name`` from ``start`` to ``end``, by ``day`` or ``month``."""
    dates = sequence(lit(start), lit(end), expr(f"INTERVAL 1 {step}"))
    return spark.range(1, numPartitions=1).select(explode(dates).alias(name))
