"""Data cleaning rules in DuckDB SQL, shared by the other ``_sql`` modules.

These reference queries favor clarity over scalability. They expect each input table to be
registered as a view of the same name.
"""

NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
DATE = r"\d{4}-\d{2}-\d{2}"
TIME_OF_DAY = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIMESTAMP = rf"\s*{DATE}([ T]{TIME_OF_DAY}(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?\s*"


def _strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    """Build SQL that casts ``expr`` to ``data_type`` if it fully matches ``pattern``, else null."""
    cast_expr = f"try_cast({_strip_whitespace(expr)} AS {data_type})"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {cast_expr} END"


def parse_money(expr: str) -> str:
    """Build SQL that parses ``expr`` as a monetary amount with two decimal places."""
    return cast_if_matches(expr, rf"\s*{NUMBER}\s*", "DECIMAL(18, 2)")


def quantity(expr: str) -> str:
    """Build SQL that parses ``expr`` as a 32-bit integer."""
    return cast_if_matches(expr, r"\s*[+-]?\d+\s*", "INTEGER")


def parse_iso_timestamp(expr: str) -> str:
    """Build SQL that parses ``expr`` as an ISO 8601 timestamp, normalized to UTC."""
    has_offset = rf"regexp_matches({expr}, ':\d\d(\.\d+)?[+-]')"
    utc_ts = to_utc(cast_if_matches(expr, _TIMESTAMP, "TIMESTAMPTZ"))
    return f"CASE WHEN {has_offset} THEN {utc_ts} ELSE {cast_if_matches(expr, _TIMESTAMP, 'TIMESTAMP')} END"


def parse_plain_timestamp(expr: str) -> str:
    """Build SQL that parses ``expr`` as a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return cast_if_matches(expr, f"{DATE} {TIME_OF_DAY}", "TIMESTAMP")


def parse_local_date(expr: str) -> str:
    """Build SQL that extracts the date from a valid timestamp string, ignoring any UTC offset."""
    date_expr = f"try_cast(left({_strip_whitespace(expr)}, 10) AS DATE)"
    return f"CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP}') THEN {date_expr} END"


def to_utc(expr: str) -> str:
    """Build SQL that converts ``expr`` to a naive UTC timestamp in any session time zone."""
    return f"make_timestamp(epoch_us({expr}))"


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides counts or amounts using integer math, rounding half away from zero."""
    num, denom = (
        f"CAST(({expr}) * 100 AS HUGEINT)" for expr in (numerator, denominator)
    )
    unscaled = f"sign({num}) * ((2 * {10**scale} * abs({num}) + {denom}) // nullif(2 * {denom}, 0))"
    return f"(CAST({unscaled} AS DECIMAL(33, 0)) * {10**-scale:.{scale}f})"


def total(amount: str, predicate: str = "true") -> str:
    """Build SQL that sums a monetary ``amount`` where ``predicate`` holds, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER ({predicate}), 0)::DECIMAL(38, 2)"


def clean_orders(source: str, extra_columns: str) -> str:
    """Build SQL that selects cleaned, valid orders from ``source``, plus ``extra_columns``."""
    return f"""
        SELECT trim(r.order_id, ' ') AS order_id, trim(r.contractor_id, ' ') AS contractor_id,
               placed AS created_at, placed::DATE AS created_date,
               date_trunc('month', placed)::DATE AS created_month,
               state AS status, amount AS total_amount,
               coalesce(state = 'completed', false) AS is_completed,
               coalesce(state = 'cancelled', false) AS is_cancelled,
               coalesce(state = 'pending', false) AS is_pending, {extra_columns}
        FROM (SELECT *, {parse_iso_timestamp("created_at")} AS placed, {parse_money("total_amount")} AS amount,
                     lower(trim(status, ' ')) AS state
              FROM {source}) r
        WHERE r.order_id IS NOT NULL AND r.contractor_id IS NOT NULL AND amount >= 0
    """


def clean_contractors(source: str, extra_columns: str) -> str:
    """Build SQL that selects cleaned, valid contractors from ``source``, plus ``extra_columns``."""
    return f"""
        SELECT trim(r.contractor_id, ' ') AS contractor_id, trim(name, ' ') AS contractor_name,
               lower(trim(region, ' ')) AS region, lower(trim(r.plan_type, ' ')) AS plan_type,
               coalesce(list_position(['starter', 'professional', 'enterprise'],
                                      lower(trim(r.plan_type, ' '))), 0) AS plan_tier,
               {parse_local_date("created_at")} AS created_date, {extra_columns}
        FROM {source} r
        WHERE r.contractor_id IS NOT NULL AND name IS NOT NULL
    """


def with_input_cutoffs(
    query: str, load_cutoff: str, change_cutoff: str = "infinity"
) -> str:
    """Restrict ``query`` to raw rows and order events on or before their cutoff dates."""
    feed_ctes = ", ".join(
        f"raw_{feed} AS (FROM main.raw_{feed} WHERE {to_utc('loaded_at')}::DATE <= DATE '{load_cutoff}')"
        for feed in ("orders", "contractors", "order_items")
    )
    events_sql = f"FROM main.order_changes WHERE {to_utc('changed_at')}::DATE <= DATE '{change_cutoff}'"
    return f"WITH {feed_ctes}, order_changes AS ({events_sql}) FROM ({query})"


_LOADED_AT = f"{to_utc('loaded_at')} AS loaded_at"

# WITH clause defining CTEs for the cleaned inputs. Queries may append their own CTEs.
WITH_STAGING = f"""
    WITH RECURSIVE staged_orders AS ({clean_orders("raw_orders", _LOADED_AT)}),
    staged_contractors AS ({clean_contractors("raw_contractors", _LOADED_AT)}),
    staged_items AS (
        SELECT trim(r.item_id, ' ') AS item_id, trim(r.order_id, ' ') AS order_id,
               trim(r.product_id, ' ') AS product_id, units AS quantity, price AS unit_price,
               units * price::DECIMAL(38, 2) AS line_amount, {_LOADED_AT}
        FROM (SELECT *, {quantity("quantity")} AS units, {parse_money("unit_price")} AS price
              FROM raw_order_items) r
        WHERE r.item_id IS NOT NULL AND r.order_id IS NOT NULL AND r.product_id IS NOT NULL
          AND units > 0 AND price > 0
    ),
    current_contractors AS (
        SELECT * EXCLUDE (loaded_at) FROM staged_contractors
        QUALIFY row_number() OVER (
            PARTITION BY contractor_id
            ORDER BY loaded_at DESC, contractor_name DESC, region DESC NULLS LAST,
                     plan_type DESC NULLS LAST, created_date DESC NULLS LAST) = 1
    ),
    purchases AS (SELECT * FROM staged_orders WHERE is_completed AND created_date IS NOT NULL),
    order_events AS (
        {clean_orders("order_changes", f"{to_utc('changed_at')} AS changed_at, change_id")}
    ),
    winning_events AS (
        SELECT * FROM order_events
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
    ),
    orders_after_events AS (
        SELECT * FROM staged_orders WHERE order_id NOT IN (SELECT order_id FROM winning_events)
        UNION ALL BY NAME
        SELECT * FROM winning_events
    ),
    edits AS (
        {clean_contractors("contractor_updates", f"{to_utc('updated_at')} AS updated_at, update_id")}
    )
"""
