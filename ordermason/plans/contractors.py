"""Apply account edits to maintain each contractor's latest state and plan history."""

from pyspark.sql import DataFrame

from ordermason.operators.changes import (
    CONTRACTOR_RECENCY,
    clean_contractor_edits,
    get_latest_contractor_states,
)
from ordermason.operators.keys import filter_newer_records
from ordermason.operators.plan_history import plan_history
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse


def merge_contractor_updates(
    warehouse: Warehouse, inputs: Inputs, raw_edits: DataFrame
) -> DataFrame:
    """Upsert each contractor's latest edit into ``marts.contractors`` and return the table.

    The table is initialized from the feed's current rows. New contractors are inserted, no rows
    are deleted, and late-arriving edits older than the stored row are ignored.
    """
    table = warehouse.table(
        "marts", "contractors", key=["contractor_id"], internal=["updated_at"]
    )
    if not table.exists():
        null_edit_columns = (
            "timestamp(NULL) AS updated_at",
            "bigint(NULL) AS update_id",
        )
        table.replace(inputs.current_contractors().selectExpr("*", *null_edit_columns))
    latest_states = get_latest_contractor_states(raw_edits)
    table.upsert(
        filter_newer_records(latest_states, table.read(), table.key, CONTRACTOR_RECENCY)
    )
    return table.read().drop(*table.internal)


def store_plan_history(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Rebuild ``marts.contractor_plan_history`` from the feed and all account edits."""
    edits = clean_contractor_edits(inputs.table("contractor_updates"))
    history = plan_history(inputs.current_contractors(), edits)
    return warehouse.table("marts", "contractor_plan_history").replace(history)
