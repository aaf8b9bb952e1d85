"""Schemas for the CSV feeds and input tables."""

# The three CSV feeds. All columns are strings, and the first is the record ID.
FEED_COLUMNS = {
    "orders": ("order_id", "contractor_id", "created_at", "status", "total_amount"),
    "contractors": ("contractor_id", "name", "region", "plan_type", "created_at"),
    "order_items": ("item_id", "order_id", "product_id", "quantity", "unit_price"),
}
FEEDS = tuple(FEED_COLUMNS)

# Lineage columns for staged rows: the ingestion batch and the load date of the source file drop.
BATCH_COLUMN = "ingest_batch"
DROP_DATE_COLUMN = "_drop_date"

# The timestamp column used to apply a run's cutoff to each input table.
ARRIVAL_COLUMNS = {
    **{f"raw_{feed}": "loaded_at" for feed in FEEDS},
    "order_changes": "changed_at",
}


def header_to_column_name(header_name: str) -> str:
    """Return the column name for a CSV header field, using a placeholder if it is empty."""
    return header_name or "_unnamed"


def feed_schema(feed: str) -> str:
    """Return the declared schema of ``feed`` as a DDL string."""
    return ", ".join(f"{name} string" for name in FEED_COLUMNS[feed])


INPUT_SCHEMAS = {
    **{f"raw_{feed}": f"{feed_schema(feed)}, loaded_at timestamp" for feed in FEEDS},
    "feed_lines": "file_path string, line_no bigint, line_text string",
    "order_changes": f"change_id bigint, {feed_schema('orders')}, changed_at timestamp",
    "contractor_updates": f"update_id bigint, {feed_schema('contractors')}, updated_at timestamp",
    "feature_history": (
        "record_id string, event_time date, write_id bigint, plan_type string, region string, "
        "days_since_last_order bigint, orders_l7d bigint, orders_l30d bigint, "
        "orders_l90d bigint, spend_l90d double"
    ),
    "label_requests": "request_id bigint, record_id string, label_date date",
    "job_logs": "log_id bigint, ts timestamp, job string, run_id bigint, message string",
    "job_metrics": "run_id bigint, ts timestamp, job string, elapsed_ms bigint",
}
