"""Tests for parsing, rounding and date helpers. The malformed inputs are synthetic."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import expr

from ordermason.functions import dates, parsing
from ordermason.functions.frames import create_literal_df
from ordermason.functions.numbers import rounded_ratio
from tests.support import collect_by_key

MONEY_CASES = {
    "12.50": Decimal("12.50"),
    " 20.005\t": Decimal("20.01"),
    "-0.004": Decimal("0.00"),
    "-0.005": Decimal("-0.01"),
    "+7": Decimal("7.00"),
    ".5": Decimal("0.50"),
    "1.5e2": Decimal("150.00"),
    **dict.fromkeys(
        ["1e-10000", "-1e-99999999999", "0e50", " 0.0E+99999 "], Decimal("0.00")
    ),
    "5e-3": Decimal("0.01"),
    f"0.{'0' * 10_000}25e10001": Decimal("2.50"),
    "9999999999999999.99": Decimal("9999999999999999.99"),
    **dict.fromkeys(
        ["9999999999999999.995", "1e400", "1e9999999999", "$5", "1,204.50", "NaN", ""]
    ),
    **dict.fromkeys(["１２.00", "\x011.50", "1.5\x01"]),
}
QUANTITY_CASES = {
    "3": 3,
    " +4\t": 4,
    "-1": -1,
    "2147483647": 2147483647,
    **dict.fromkeys(["2147483648", "2.0", "1e2", "two", "12 ea", ""]),
}
ISO_TIMESTAMP_CASES = {
    "2024-02-29": datetime(2024, 2, 29),
    " 2024-06-01 10:00:00\t": datetime(2024, 6, 1, 10),
    "2024-06-01T10:00:00.25Z": datetime(2024, 6, 1, 10, 0, 0, 250000),
    "2024-06-01T01:00:00+02:00": datetime(2024, 5, 31, 23),
    **dict.fromkeys(
        ["2023-02-29", "2024", "2024-6-1", "2024-06-01 10:00", "06/01/2024 10:00"]
    ),
}
PLAIN_TIMESTAMP_CASES = {
    "2024-06-01 10:00:00": datetime(2024, 6, 1, 10),
    **dict.fromkeys(
        [" 2024-06-01 10:00:00", "2024-06-01T10:00:00", "2024-06-01 10:00:00\n"]
    ),
    **dict.fromkeys(["2024-06-01", "2024-06-31 10:00:00", "2024-06-01 24:00:00"]),
}
LOCAL_DATE_CASES = {
    "2024-06-01T01:00:00+02:00": date(2024, 6, 1),
    " 2024-06-01 ": date(2024, 6, 1),
    **dict.fromkeys(["2024-06-01 soon", "2024-06-01 25:00:00"]),
}
CATEGORY_CASES = {" RÉGION Sud ": "région sud", "completed\t": "completed\t", "  ": ""}


def parse_all(spark, rule, texts) -> dict:
    df = create_literal_df(spark, [{"text": text} for text in texts], "text string")
    return collect_by_key(df.withColumn("value", expr(rule("text"))), "text", "value")


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (parsing.money, MONEY_CASES),
        (parsing.quantity, QUANTITY_CASES),
        (parsing.iso_time, ISO_TIMESTAMP_CASES),
        (parsing.plain_time, PLAIN_TIMESTAMP_CASES),
        (parsing.written_date, LOCAL_DATE_CASES),
        (parsing.category, CATEGORY_CASES),
    ],
)
def test_parses_valid_input_and_returns_null_otherwise(spark, rule, expected):
    assert parse_all(spark, rule, [*expected, None]) == {**expected, None: None}


def test_money_parser_matches_python_decimal_on_random_input(spark):
    def parse_with_decimal(text: str) -> Decimal | None:
        if not re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*", text, re.ASCII
        ):
            return None
        return Decimal(text.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)

    def make_random_text(max_length: int) -> str:
        return "".join(
            rng.choices("01599915.e-+ \t\x01٣", k=rng.randint(0, max_length))
        )

    rng = Random(0)
    texts = {f"{make_random_text(3)}.{make_random_text(2)}" for _ in range(4000)}
    assert parse_all(spark, parsing.money, texts) == {
        text: parse_with_decimal(text) for text in texts
    }


@pytest.mark.parametrize("places", [1, 2, 4])
def test_ratio_is_the_exact_quotient_rounded_half_away_from_zero(spark, places):
    rng = Random(places)
    cents = [
        (rng.randint(-500, 500), rng.choice([8, 16, 40, 200, 777])) for _ in range(300)
    ]
    cents += [
        (10**12 - 1, 2 * 10 ** (12 + places)),
        (10**20 + 1, 2),
        (-1, 10**9),
        (5, 0),
    ]
    rows = [{"a": Decimal(a) / 100, "b": Decimal(b) / 100} for a, b in cents]
    df = create_literal_df(spark, rows, "a decimal(38,2), b decimal(38,2)")

    for a, b, ratio in df.select("*", rounded_ratio(df.a, df.b, places)).collect():
        if b == 0:
            assert ratio is None
        else:
            unscaled = int(abs(Fraction(a) / Fraction(b)) * 10**places + Fraction(1, 2))
            assert ratio == Fraction(unscaled if a >= 0 else -unscaled, 10**places)


def test_date_arithmetic_handles_year_boundaries_and_leap_days():
    assert dates.month_start(date(2024, 2, 29), -5) == date(2023, 9, 1)
    assert dates.month_start(date(2024, 12, 31), 1) == date(2025, 1, 1)
    assert dates.month_ends(date(2024, 3, 30), 2) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert dates.month_ends(date(2024, 3, 31), 1) == [date(2024, 3, 31)]
    assert dates.week_start(date(2024, 6, 30)) == date(2024, 6, 24)
    assert dates.weekly_dates(date(2024, 1, 7), 2) == [
        date(2023, 12, 31),
        date(2024, 1, 7),
    ]
