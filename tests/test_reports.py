"""Test revenue, retention and product reports against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal
from random import Random
from statistics import median_low

import pytest

from ordermason.operators.products import median_prices
from ordermason.queries import feeds, models, quality, retention, revenue
from tests.support import (
    days_ago,
    collect_by_key,
    contractor,
    contractor_update,
    item,
    order,
    collect_sorted_rows,
)


def bought(contractor_id: str, created_at: str, amount: str = "10") -> tuple:
    return order(contractor=contractor_id, created=created_at, amount=amount)


def test_mrr_growth_skips_empty_months_and_is_null_after_zero_revenue(ask):
    orders = [
        bought("C1", "2023-12-31", "999"),
        bought("C1", "2024-01-01", "100"),
        bought("C2", "2024-01-31", "100.01"),
        bought("C1", "2024-03-15", "0"),
        bought("C1", "2024-04-15", "80"),
        bought("C1", "2099-01-01", "79"),
        order(status="cancelled"),
    ]
    assert ask(revenue.mrr_trend, raw_orders=orders).collect() == [
        ("2024-01", Decimal("200.01"), None, 2, 2, Decimal("100.01")),
        ("2024-03", 0, -100.0, 1, 1, 0),
        ("2024-04", 80, None, 1, 1, 80),
        ("2099-01", 79, -1.3, 1, 1, 79),
    ]


def test_mrr_movements_assign_each_change_to_one_category(ask):
    orders = [
        bought("new", "2024-02-01", "1"),
        *(bought("back", "2022-01-01", "9"), bought("back", "2024-02-01", "2")),
        *(bought("grows", "2024-01-01", "10"), bought("grows", "2024-02-01", "14")),
        *(bought("shrinks", "2024-01-01", "10"), bought("shrinks", "2024-02-01", "2")),
        bought("lost", "2024-01-01", "16"),
    ]
    movements = collect_sorted_rows(ask(revenue.mrr_movements, raw_orders=orders))
    assert movements[1] == ("2024-02", 36, 1, 2, 4, 8, 16, 19)
    assert movements[5] == ("2024-06", 0, 0, 0, 0, 0, 0, 0)


def test_expansion_counts_towards_net_but_not_gross_retention(ask):
    orders = [
        *(bought("grows", "2023-03-01", "10"), bought("grows", "2024-03-31", "30")),
        bought("lost", "2023-03-01", "10"),
        bought("new", "2024-03-01", "500"),
    ]
    contractors = map(contractor, ("grows", "lost", "new"))
    result_df = ask(
        revenue.net_revenue_retention, raw_orders=orders, raw_contractors=contractors
    )
    assert result_df.collect() == [("2024-03", "starter", 2, 1, 20, 30, 150.0, 50.0)]


def test_month_closes_after_first_day_of_next_month(ask):
    orders = [
        order(created="2024-05-31", amount="8", loaded="2024-06-01 23:59:59"),
        order(created="2024-05-01", amount="1", loaded="2024-06-02 00:00:00"),
    ]
    result_df = ask(revenue.mrr_restatement, raw_orders=orders)
    assert result_df.collect() == [("2024-05", 8, 1, 9, 1, 12.5)]


def test_calendar_has_no_gaps_and_rolling_window_includes_prior_year(ask):
    calendar_df = ask(
        revenue.daily_revenue_calendar, raw_orders=[bought("C1", "2023-12-02")]
    )
    totals = collect_by_key(
        calendar_df, "calendar_date", "spend_l30d", "spend_month_to_date"
    )
    assert len(totals) == 366
    assert (totals[date(2024, 1, 1)], totals[date(2024, 1, 2)]) == ((10, 0), (0, 0))


def test_regional_aov_counts_order_once_per_matching_contractor_row(ask):
    result_df = ask(
        revenue.regional_aov,
        raw_orders=[
            order(amount="1"),
            order(contractor="C2"),
            order(contractor="unknown"),
        ],
        raw_contractors=[contractor(), contractor(region=" WEST"), contractor("C2")],
    )
    assert result_df.collect() == [("west", 2, 3, 12, 4, 1, 10)]


def test_plan_history_determines_revenue_attribution_and_migrations(ask):
    history_df = ask(
        models.contractor_plan_history,
        raw_contractors=[contractor(plan="starter")],
        contractor_updates=[
            contractor_update(1, "2024-01-01", plan="STARTER"),
            contractor_update(3, "2024-03-01 12:30", plan="enterprise"),
            contractor_update(2, "2024-03-01 12:30", plan="professional"),
        ],
        raw_orders=[
            bought("C1", "2024-03-01 12:29:59", "1"),
            bought("C1", "2024-03-01 12:30:00"),
        ],
    )
    changed_at = datetime(2024, 3, 1, 12, 30)
    assert collect_sorted_rows(history_df) == [
        ("C1", 1, "starter", None, changed_at, False),
        ("C1", 2, "enterprise", changed_at, None, True),
    ]
    spend = collect_by_key(ask(revenue.revenue_by_plan_at_order), "plan_type", "spend")
    assert spend == {"starter": 1, "enterprise": 10}
    migrations = ask(revenue.plan_migrations).collect()
    assert migrations == [("2024-03", "starter", "enterprise", "upgrade", 1, 1)]


def test_retention_window_starts_day_after_first_order(ask):
    gaps = (0, 1, 30, 31, 60, 61, 90, 91)
    result_df = ask(
        retention.retention_by_plan,
        raw_contractors=[contractor(str(gap)) for gap in gaps],
        raw_orders=[
            bought(str(gap), days_ago(200 - day)) for gap in gaps for day in (0, gap)
        ],
    )
    assert result_df.collect() == [("starter", 8, 25.0, 50.0, 75.0)]


def test_repeat_order_curve_censors_recent_first_orders(ask):
    ages = {"repeats": [100, 90], "never": [100], "recent": [5]}
    curve_df = ask(
        retention.repeat_order_curve,
        raw_contractors=map(contractor, ages),
        raw_orders=[bought(id_, days_ago(age)) for id_ in ages for age in ages[id_]],
    )
    by_day = collect_by_key(curve_df, "day_no", "waiting", "repeats", "retention")
    assert (by_day[5], by_day[10], by_day[90]) == ((3, 0, 0), (2, 1, 0.5), (1, 0, 0.5))


def test_lapsed_contractors_last_ordered_30_to_60_days_ago(ask):
    ages = {
        "just": [30],
        "long": [60],
        "before": [61],
        "recent": [40, 29],
        "future": [40, -9],
    }
    lapsed_df = ask(
        retention.lapsed_contractors,
        raw_contractors=map(contractor, ages),
        raw_orders=[bought(id_, days_ago(age)) for id_ in ages for age in ages[id_]],
    )
    statuses = lapsed_df.select("contractor_id", "activity_status").collect()
    assert statuses == [("long", "at_risk"), ("just", "active")]


def test_forecast_preserves_contractor_count_per_plan(spark, folders):
    forecast_df = retention.activity_status_forecast(spark, folders["awkward"])
    totals = (
        forecast_df.groupBy("plan_type", "months_ahead")
        .sum("expected_contractors")
        .collect()
    )
    first_month_counts = {
        plan: round(count) for plan, month, count in totals if month == 1
    }
    assert all(
        count == pytest.approx(first_month_counts[plan]) for plan, _, count in totals
    )


def test_top_products_count_each_item_once_and_break_ties_by_lowest_id(ask):
    top_products_df = ask(
        revenue.top_products_by_region,
        raw_contractors=[contractor()],
        raw_orders=[order(), order()],
        raw_order_items=[item(product=f"P{number:02d}") for number in range(12)],
    )
    assert collect_sorted_rows(top_products_df) == [
        ("west", n + 1, f"P{n:02d}", 10, 1, 1) for n in range(10)
    ]


def test_median_price_is_exact_within_and_across_price_buckets(deliver):
    rng = Random(0)
    cents = {
        f"P{size}-{spread}": [rng.randint(10**6, 10**6 + spread) for _ in range(size)]
        for size in (1, 2, 3, 50, 301)
        for spread in (0, 5, 10**4, 10**17)
    }
    prices = {
        product: [Decimal(value) / 100 for value in cents[product]] for product in cents
    }
    items = [
        item(product=name, price=str(price))
        for name in prices
        for price in prices[name]
    ]
    medians_df = median_prices(deliver(raw_order_items=items).items())
    expected = {product: median_low(values) for product, values in prices.items()}
    assert collect_by_key(medians_df, "product_id", "median_price") == expected


def test_price_outliers_differ_from_median_by_more_than_factor_of_three(ask):
    items = [item(price=price) for price in ("2.99", "3", "9", "27", "27.01")]
    outliers_df = ask(quality.unit_price_outliers, raw_order_items=items)
    assert collect_by_key(outliers_df, "direction", "unit_price") == {
        "low": Decimal("2.99"),
        "high": Decimal("27.01"),
    }


def test_recent_orders_sort_by_parsed_timestamp(ask):
    times = {
        "late": "2024-06-01T00:00:00-05:00",
        "early": "2024-06-01T04:00:00",
        "last": "soon",
    }
    recent_df = ask(
        feeds.recent_orders,
        raw_orders=[order(id_, created=times[id_]) for id_ in times],
    )
    assert recent_df.select("order_id", "created_at").collect() == list(times.items())


def test_spend_export_groups_by_raw_contractor_id(ask):
    ids = ("C1", " C1", "", None, 'a,"b"\nc')
    orders = [
        *(order(contractor=id_) for id_ in ids),
        order(status="Completed"),
        order(amount="?"),
    ]
    spend_df = ask(feeds.contractor_spend_export, raw_orders=orders)
    expected = {**dict.fromkeys(ids, (1, 10)), "C1": (2, 10)}
    assert (
        collect_by_key(spend_df, "contractor_id", "order_count", "total_spend")
        == expected
    )
