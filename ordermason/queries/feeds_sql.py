"""DuckDB SQL equivalents of the queries in :mod:`ordermason.queries.feeds`."""

from ordermason.queries.staging_sql import (
    DATE,
    NUMBER,
    parse_iso_timestamp,
    parse_money,
    parse_plain_timestamp,
    quantity,
    cast_if_matches,
    to_utc,
    parse_local_date,
)

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_FEEDS = "('orders', 'contractors', 'order_items')"

_WITH_CELLS = f"""
    WITH files AS (
        SELECT DISTINCT file_path, split_part(file_path, '/', 1) AS feed FROM feed_lines
    ),
    lines AS (
        SELECT *, split_part(file_path, '/', 1) AS feed,
               line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
               CASE WHEN regexp_full_match(line_text, '{_FIELD}(?:,{_FIELD})*') THEN
                   [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                    FOR field IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)]
               END AS fields
        FROM feed_lines WHERE trim(line_text, ' ') <> ''
    ),
    headers AS (SELECT feed, file_path, fields AS names FROM lines WHERE is_header),
    header_columns AS (
        SELECT feed, file_path, lower(trim(name, ' ')) AS column_name, min(place) AS place
        FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM headers)
        GROUP BY ALL
    ),
    body AS (
        SELECT *, coalesce(len(fields) = len(names), false) AS is_record
        FROM lines JOIN headers USING (feed, file_path) WHERE NOT is_header
    ),
    cells AS (
        SELECT feed, file_path, line_no, column_name, nullif(fields[place], '') AS cell
        FROM body LEFT JOIN header_columns USING (feed, file_path) WHERE is_record
    )
"""


def _cell_sql(column: str) -> str:
    return f"(max(cell) FILTER (column_name = '{column}'))"


_AS_DATE = cast_if_matches("cell", DATE, "DATE")
_WHOLE_NUMBER = cast_if_matches("cell", r"[+-]?\d+", "BIGINT")

RAW_CATALOG_CRAWL = f"""
    {_WITH_CELLS},
    types AS (
        SELECT feed, column_name, count(*) AS value_count,
               CASE WHEN bool_and({_WHOLE_NUMBER} IS NOT NULL) THEN 'bigint'
                    WHEN bool_and(regexp_full_match(cell, '{NUMBER}')) THEN 'double'
                    WHEN bool_and({_AS_DATE} IS NOT NULL) THEN 'date'
                    WHEN bool_and(coalesce({parse_plain_timestamp("cell")}, {_AS_DATE}) IS NOT NULL)
                    THEN 'timestamp' END AS narrowest
        FROM (SELECT feed, column_name, trim(cell, ' ') AS cell FROM cells)
        WHERE cell <> '' GROUP BY feed, column_name
    )
    SELECT feed, column_name, coalesce(narrowest, 'string') AS inferred_type,
           CASE WHEN last_file <> newest THEN 'vanished' WHEN first_file <> oldest THEN 'added'
                ELSE 'stable' END AS state,
           file_count, first_file, last_file, coalesce(value_count, 0) AS value_count
    FROM (SELECT feed, column_name, count(*) AS file_count, min(file_path) AS first_file,
                 max(file_path) AS last_file
          FROM header_columns GROUP BY ALL)
    JOIN (SELECT feed, min(file_path) AS oldest, max(file_path) AS newest
          FROM files GROUP BY feed) USING (feed)
    LEFT JOIN types USING (feed, column_name)
"""

LOAD_RAW_TABLES = f"""
    {_WITH_CELLS}
    SELECT feed, count(*) AS file_count,
           (SELECT count(DISTINCT column_name)::INTEGER FROM header_columns c
            WHERE c.feed = f.feed) AS column_count,
           (SELECT count(*) FROM body b WHERE b.feed = f.feed AND is_record) AS row_count,
           (SELECT count(*) FROM body b WHERE b.feed = f.feed AND NOT is_record) AS malformed_count
    FROM files f WHERE feed IN {_FEEDS} GROUP BY feed
"""

READ_DRIFTING_ORDERS = f"""
    {_WITH_CELLS}
    SELECT file_path, {_cell_sql("order_id")} AS order_id, {_cell_sql("contractor_id")} AS contractor_id,
           {_cell_sql("created_at")} AS created_at, {_cell_sql("status")} AS status,
           {_cell_sql("total_amount")} AS total_amount, {_cell_sql("po_number")} AS po_number,
           {_cell_sql("channel")} AS channel
    FROM cells WHERE feed = 'orders' GROUP BY file_path, line_no
"""

INGEST_DRIFTING_FEEDS = f"""
    {_WITH_CELLS},
    kept AS (
        SELECT feed, file_path, line_no FROM cells GROUP BY ALL
        HAVING CASE feed
            WHEN 'orders' THEN {_cell_sql("order_id")} IS NOT NULL
                AND {_cell_sql("contractor_id")} IS NOT NULL AND {parse_money(_cell_sql("total_amount"))} >= 0
            WHEN 'contractors' THEN {_cell_sql("contractor_id")} IS NOT NULL
                AND {_cell_sql("name")} IS NOT NULL
            ELSE {_cell_sql("item_id")} IS NOT NULL AND {_cell_sql("order_id")} IS NOT NULL
                AND {quantity(_cell_sql("quantity"))} > 0 AND {parse_money(_cell_sql("unit_price"))} > 0 END
    ),
    filled AS (
        SELECT feed, column_name, count(*) AS filled_rows
        FROM cells JOIN kept USING (feed, file_path, line_no)
        WHERE CASE feed || '.' || column_name
            WHEN 'orders.created_at' THEN {parse_plain_timestamp("cell")} IS NOT NULL
            WHEN 'contractors.created_at' THEN {parse_local_date("cell")} IS NOT NULL
            ELSE cell IS NOT NULL END
        GROUP BY ALL
    )
    SELECT feed, column_name, (SELECT count(*) FROM kept k WHERE k.feed = c.feed) AS staged_rows,
           coalesce(filled_rows, 0) AS filled_rows,
           NOT list_contains(CASE feed
               WHEN 'orders'
               THEN ['order_id', 'contractor_id', 'created_at', 'status', 'total_amount']
               WHEN 'contractors'
               THEN ['contractor_id', 'name', 'region', 'plan_type', 'created_at']
               ELSE ['item_id', 'order_id', 'product_id', 'quantity', 'unit_price']
           END, column_name) AS passed_through
    FROM (SELECT DISTINCT feed, column_name FROM header_columns WHERE feed IN {_FEEDS}) c
    LEFT JOIN filled USING (feed, column_name)
"""

MALFORMED_FEED_LINES = f"""
    {_WITH_CELLS}
    SELECT feed, file_path, line_no,
           CASE WHEN names IS NULL THEN 'broken_header' WHEN fields IS NULL THEN 'broken_quoting'
                WHEN len(fields) < len(names) THEN 'too_few_fields' ELSE 'too_many_fields'
           END AS problem, line_text
    FROM body WHERE NOT is_record
"""

STAGING_REJECTS = f"""
    SELECT feed, record_key, verdict[1] AS reason, verdict[2] AS bad_value,
           {to_utc("loaded_at")} AS loaded_at
    FROM (
        SELECT 'orders' AS feed, order_id AS record_key, loaded_at,
               CASE WHEN order_id IS NULL THEN ['null_order_id']
                    WHEN contractor_id IS NULL THEN ['null_contractor_id']
                    WHEN {parse_money("total_amount")} IS NULL THEN ['unreadable_amount', total_amount]
                    WHEN {parse_money("total_amount")} < 0 THEN ['negative_amount', total_amount]
               END AS verdict
        FROM raw_orders
        UNION ALL
        SELECT 'contractors', contractor_id, loaded_at,
               CASE WHEN contractor_id IS NULL THEN ['null_contractor_id']
                    WHEN name IS NULL THEN ['null_name'] END
        FROM raw_contractors
        UNION ALL
        SELECT 'order_items', item_id, loaded_at,
               CASE WHEN item_id IS NULL THEN ['null_item_id']
                    WHEN order_id IS NULL THEN ['null_order_id']
                    WHEN product_id IS NULL THEN ['null_product_id']
                    WHEN {quantity("quantity")} IS NULL THEN ['unreadable_quantity', quantity]
                    WHEN {quantity("quantity")} <= 0 THEN ['nonpositive_quantity', quantity]
                    WHEN {parse_money("unit_price")} IS NULL THEN ['unreadable_price', unit_price]
                    WHEN {parse_money("unit_price")} <= 0 THEN ['nonpositive_price', unit_price] END
        FROM raw_order_items
    ) WHERE verdict IS NOT NULL
"""

RECENT_ORDERS = f"""
    SELECT order_id, contractor_id, created_at, status, total_amount FROM raw_orders
    ORDER BY {parse_iso_timestamp("created_at")} DESC NULLS LAST,
             1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST
    LIMIT 100
"""

CONTRACTOR_SPEND_EXPORT = f"""
    SELECT contractor_id, count(*) AS order_count, sum({parse_money("total_amount")}) AS total_spend
    FROM raw_orders WHERE status = 'completed' GROUP BY ALL ORDER BY total_spend DESC NULLS LAST
"""
