"""Parse raw feed strings into typed values. Malformed input yields null and never fails a job.

Each function takes and returns SQL expression strings, so DataFrames and catalog views share the
same rules. Spark's casts are too permissive for the feeds (``2024`` as a timestamp, non-ASCII
digits as an amount), so a regex validates the format and the cast then checks the range.
"""

from collections.abc import Mapping

from ordermason.functions.numbers import MONEY

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d:\d\d:\d\d"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_TIMESTAMP_PATTERN = (
    rf"{DATE_PATTERN}(?:[ T]{CLOCK_PATTERN}(?:\.\d+)?{_TIMEZONE_PATTERN}?)?"
)


def matches(expr: str, pattern: str) -> str:
    """Return a predicate that tests whether ``expr`` fully matches ``pattern``."""
    return rf"{expr} RLIKE r'^{pattern}\z'"


def cast_if_matching(expr: str, pattern: str, data_type: str) -> str:
    """Cast ``expr`` to ``data_type`` if it fully matches ``pattern`` and is in range, else null."""
    return (
        f"CASE WHEN {matches(expr, pattern)} THEN try_cast({expr} AS {data_type}) END"
    )


def money(column: str) -> str:
    """Parse a decimal amount, rounding half away from zero to cents."""
    text = f"string({column})"
    # Fast path: nearly every amount is unpadded ASCII with two decimal places. For these values
    # the cast is as strict as the regex, which is several times slower.
    is_standard_format = (
        f"substr({text}, -3, 1) = '.' AND length({text}) = octet_length({text}) "
        f"AND {text} >= '0' AND substr({text}, -1) >= '0'"
    )
    is_number = matches(text, rf"\s*{NUMBER_PATTERN}\s*")
    # The decimal cast rejects 0e50 and fails on 1e-999999999, so check the magnitude as a double,
    # which accepts any exponent.
    magnitude = f"CASE WHEN {is_number} THEN abs(double({text})) END"
    return (
        f"CASE WHEN ({is_standard_format}) OR ({magnitude} >= 1e-3 AND {magnitude} < 1e17) "
        f"THEN try_cast({text} AS {MONEY}) WHEN {magnitude} < 1e-3 THEN CAST(0 AS {MONEY}) END"
    )


def quantity(column: str) -> str:
    """Parse a 32-bit integer; ``2.5`` yields null rather than being rounded."""
    return f"try_cast(string({column}) AS int)"


def iso_time(column: str) -> str:
    """Parse an ISO date with optional time (default midnight), fractional seconds and time zone."""
    return cast_if_matching(column, rf"\s*{_TIMESTAMP_PATTERN}\s*", "timestamp")


def plain_time(column: str) -> str:
    """Parse a timestamp strictly as ``yyyy-MM-dd HH:mm:ss``, the order feed's expected format."""
    return cast_if_matching(column, f"{DATE_PATTERN} {CLOCK_PATTERN}", "timestamp")


def written_date(column: str) -> str:
    """Parse the local date from a valid ISO timestamp, ignoring any time zone offset."""
    return (
        f"CASE WHEN {iso_time(column)} IS NOT NULL THEN try_cast({column} AS date) END"
    )


def category(column: str) -> str:
    """Trim and lowercase a categorical value such as a status, region or plan."""
    return f"lower(trim({column}))"


def parse_once(expressions: Mapping[str, str]) -> str:
    """Build a select item with one column per named expression, each evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    reparse the same string for every predicate. Filters on generator output are not pushed down,
    while filters on all other columns still reach the scan.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return f"inline(array(named_struct({fields})))"
