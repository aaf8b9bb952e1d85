"""Helpers for columns with caller-supplied names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit

from ordermason.functions.frames import quoted


def column(name: str) -> Column:
    """Return the column ``name``, quoting it to allow dots and spaces."""
    return col(quoted(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores as needed to avoid a collision with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def div(dividend: Column, divisor: int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))
