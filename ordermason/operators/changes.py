"""Change data capture (CDC) events, each holding the full new state of an order or account.

Events can arrive late, out of order or duplicated, so the latest is selected by change timestamp,
with the event id as a tiebreaker.
"""

from pyspark.sql import DataFrame

from ordermason.operators import staging
from ordermason.operators.keys import get_latest_per_key, join_skewed

ORDER_RECENCY = ("changed_at", "change_id")
CONTRACTOR_RECENCY = ("updated_at", "update_id")


def order_events(raw_events: DataFrame) -> DataFrame:
    """Clean order events using the order staging rules, dropping those that staging rejects."""
    return staging.ORDERS.clean(raw_events, keep=ORDER_RECENCY)


def clean_contractor_edits(raw_edits: DataFrame) -> DataFrame:
    """Clean account edits using the contractor staging rules, dropping any missing an id or name."""
    return staging.CONTRACTORS.clean(raw_edits, keep=CONTRACTOR_RECENCY)


def get_latest_order_states(raw_events: DataFrame) -> DataFrame:
    """Return the latest valid event for each order."""
    return get_latest_per_key(order_events(raw_events), ["order_id"], ORDER_RECENCY)


def get_current_orders(states: DataFrame) -> DataFrame:
    """Return each order's latest event, falling back to its feed rows if it has no events.

    ``states`` holds both the cleaned feed rows and the cleaned events.
    """
    events = states.filter("change_id IS NOT NULL")
    changed = events.select("order_id").distinct()
    unchanged = join_skewed(
        states.filter("change_id IS NULL"), changed, ["order_id"], "left_anti"
    )
    return unchanged.unionByName(
        get_latest_per_key(events, ["order_id"], ORDER_RECENCY)
    )


def get_latest_contractor_states(raw_edits: DataFrame) -> DataFrame:
    """Return the latest valid edit for each contractor."""
    return get_latest_per_key(
        clean_contractor_edits(raw_edits), ["contractor_id"], CONTRACTOR_RECENCY
    )
