"""Exact sums and ratios. Monetary amounts stay decimal; doubles are used only after rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum a monetary amount over rows matching ``where``; return null if there are no values."""
    amount = col(amount) if isinstance(amount, str) else amount
    return F.sum(amount if where is None else when(where, amount)).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Like :func:`total`, but return 0 if there are no values."""
    return coalesce_zero(total(amount, where))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two counts or amounts, rounding half away from zero. Division by zero returns null.

    ``round(a / b)`` rounds twice because the division already loses precision, turning 0.00499996
    into 0.01. Subtracting the remainder first makes the division exact. The denominator must be
    non-negative.
    """
    factor = 10**decimals
    divisor = denominator * 2
    dividend = F.abs(numerator) * (2 * factor) + denominator
    quotient = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return quotient / when((numerator < 0) & (dividend >= divisor), -factor).otherwise(
        factor
    )


def percentage(numerator: Column, denominator: Column, decimals: int = 1) -> Column:
    """Return ``100 * numerator / denominator``, rounded exactly and cast to double."""
    return rounded_ratio(numerator * 100, denominator, decimals).cast("double")


def average_amount(spend: Column, order_count: Column) -> Column:
    """Return the average ``spend`` per order, rounded exactly to cents."""
    return rounded_ratio(spend, order_count, 2).cast(MONEY)
