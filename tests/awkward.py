"""Small tables with frequent edge cases and skew: a single hot key holds a third of the rows.

All values, including the corrupted text and the log lines, are synthetic test data.
"""

from datetime import timedelta
from random import Random

from tests.support import TODAY, days_ago, at, to_line_rows

BOUNDARY_DAYS = (-1, 0, 1, 6, 7, 29, 30, 31, 59, 60, 61, 62, 89, 90, 91, 180, 181, 182)
EDGE_CASE_TIMES = (
    *(
        None,
        "",
        "soon",
        "2024",
        "2024-1-5",
        "2024-06-01 10:00",
        "06/01/2024 10:00",
        "2024-06-01T",
    ),
    *(
        "2023-02-29 10:00:00",
        "2024-06-01 24:00:00",
        "2024-06-01 23:59:60",
        "0000-00-00 00:00:00",
    ),
    *(
        "2024-02-29",
        " 2024-05-31 23:59:59\t",
        "2024-06-30T23:59:59",
        "2024-06-30 23:59:59.5",
    ),
    *(
        "2024-06-01T01:00:00+02:00",
        "2024-05-31T23:30:00-01:00",
        "2024-04-01T00:00:00.123456Z",
    ),
    *("1970-01-01 00:00:00", "2099-12-31 00:00:00", "2024-06-01 10:00:00 UTC"),
)
EDGE_CASE_AMOUNTS = (
    *(
        None,
        "",
        " ",
        "n/a",
        "$5",
        "1,204.50",
        "１２",
        "NaN",
        "1e",
        "1e400",
        "-3",
        "0",
        "5.",
        ".5",
    ),
    *("-0.004", "-0.005", "0.004", "0.005", "+7", "1.5e2", "2E-1", " 20.005\t", "\n30"),
    *("9999999999999999.99", "9999999999999999.995"),
)
EDGE_CASE_QUANTITIES = (
    *(None, "", "0", "-1", "2.0", "1e2", "two", "+3", " 4\t"),
    *("2147483647", "2147483648"),
)
EDGE_CASE_STATUSES = (
    *(None, "", " ", " COMPLETED ", "completed\t", "Cancelled", "ANNULÉ"),
    *('held, "a\\b"\nc', "on\r\nhold", "late\r", "#1"),
)
PLANS = ("starter", "professional", "enterprise", " Starter", "premium", None)
REGIONS = ("West", "Midwest", "northeast ", "RÉGION SUD", None)
NAMES = (
    "Oak & Ash",
    ' "Big" Joe, Inc. ',
    "Żuraw 建設",
    "back\\slash",
    "two\nlines",
    " ",
    "",
    None,
)

EDGE_CASE_BRANCH_FILES = {
    "orders/2024-06-01/a.csv": [
        "",
        "order_id,contractor_id,created_at,status,total_amount,po_number",
        "O1,C1,2024-06-01 10:00:00,completed,10,7",
        "O1,C1,2024-06-01 10:00:00,completed,10,7",
        "   ",
        ' O2 ,"C,2",2024-06-02,"say ""hi""",1e2, 8 ',
        "O3,C3,2024-06-03 10:00:00,completed",
        "O4,C4,2024-06-03 10:00:00,completed,1,2,3",
        'O5,"C5,2024-06-03 10:00:00,completed,1,2',
        'O6,C"6,2024-06-03 10:00:00,completed,1,2',
        'O7,"C7"x,2024-06-03 10:00:00,completed,1,2',
        ",,,,,",
    ],
    "orders/2024-06-02/a.csv": [
        '" Total_Amount ",ORDER_ID,contractor_id,order_id,,Site.Code,due `day`',
        '5.005,O8,C8,other,x,"",2024-07-01',
        "-1,O9,C9,other,x,9223372036854775808, ",
    ],
    "orders/2024-06-02/b.csv": [
        "order_id,contractor_id,total_amount,channel,is_completed"
    ],
    "contractors/2024-06-01/a.csv": [
        "contractor_id,name,created_at,plan_tier",
        'C1,"Oak, Ash",2023-02-29,gold',
        "C2,,2023-01-01,",
        "C3, ,2023-01-01 10:00:00,",
    ],
    "order_items/2024-06-01/a.csv": [
        "item_id,order_id,unit_price,quantity,product_id",
        "I1,O1,0.005,+2,",
        "I2,O1,0.004,2,P1",
    ],
    "order_items/2024-06-02/a.csv": ['item_id,"order_id', "I3,O1"],
    "order_items/2024-06-03/a.csv": ["item_id, ,order_id", "I4,under a blank name,O1"],
    "invoices/2024-06-01/a.csv": ["invoice_id", "1", "2"],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, deterministically for a given seed."""
    rng = Random(seed)

    def maybe_edge_case(default, edge_cases, probability=0.12):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_key(prefix: str, cardinality: int, hot_key_ratio: float = 0.0):
        key = f"{prefix}{0 if rng.random() < hot_key_ratio else rng.randrange(cardinality)}"
        return maybe_edge_case(
            key, (None, "", "  ", f" {key} ", key.lower(), f"{key}\t"), 0.08
        )

    def make_timestamp(days: int, minutes=(0, 1, 2, 59, 60, 61)):
        offset = timedelta(days=rng.randrange(days), minutes=rng.choice(minutes))
        return at("2024-06-30 12:00") - offset

    def make_loaded_at():
        irregular = ("2024-06-01 00:00", "2024-05-31 23:59:59", "2024-07-02 06:30:01")
        regular = at("2024-07-01 06:30") - timedelta(
            days=rng.choice((0, 1, 3, 6, 40, 41, 200))
        )
        return maybe_edge_case(regular, [at(text) for text in irregular])

    def make_order_header(num_orders: int, hot_key_ratio: float):
        age = rng.choice((rng.randrange(400), rng.randrange(99), *BOUNDARY_DAYS[:2]))
        return (
            make_key("O", num_orders, hot_key_ratio),
            make_key("C", 70, 1 / 3),
            maybe_edge_case(
                days_ago(maybe_edge_case(age, BOUNDARY_DAYS, 0.3)), EDGE_CASE_TIMES
            ),
            maybe_edge_case(
                rng.choice(["completed"] * 4 + ["cancelled", "pending"]),
                EDGE_CASE_STATUSES,
            ),
            maybe_edge_case(
                rng.choice(("10.00", "10.01", "9.98", "20", "33.33", "0")),
                EDGE_CASE_AMOUNTS,
            ),
        )

    def make_order_item():
        price = rng.choice(
            ("10.00", "10.00", "10.01", "10.02", "30.00", "30.10", "3.33", "0.5")
        )
        return (
            *(make_key("I", 5000), make_key("O", 450, 1 / 3), make_key("P", 25, 1 / 3)),
            *(
                maybe_edge_case(rng.choice("112"), EDGE_CASE_QUANTITIES),
                maybe_edge_case(price, EDGE_CASE_AMOUNTS),
                make_loaded_at(),
            ),
        )

    def make_contractor(cardinality: int):
        signup_date = maybe_edge_case(
            days_ago(rng.randrange(-20, 500))[:10], EDGE_CASE_TIMES, 0.25
        )
        return (
            make_key("C", cardinality, 1 / 3),
            *map(rng.choice, (NAMES, REGIONS, PLANS)),
            signup_date,
        )

    def make_feature_row(write_id: int):
        metrics = [maybe_edge_case(rng.randrange(9), [None], 0.3) for _ in range(4)]
        profile = rng.choice(PLANS), rng.choice(REGIONS)
        return (
            make_key("C", 20, 1 / 3) or "C0",
            make_boundary_date(),
            write_id,
            *profile,
            *metrics,
            maybe_edge_case(1.5, [None]),
        )

    def make_boundary_date():
        return TODAY - timedelta(days=rng.choice(BOUNDARY_DAYS))

    def make_log_row(log_id: int):
        edge_cases = (
            None,
            "job failed",
            "Job  failed",
            "x\nJob failed: Job failed",
            "ERROR Job failed",
        )
        logged_at = make_timestamp(2, range(0, 90, 5)) - timedelta(
            seconds=rng.choice((0, 0.001, 100))
        )
        return (
            log_id,
            logged_at,
            rng.choice((*job_names, None)),
            make_run_id(),
            maybe_edge_case("INFO ok", edge_cases, 0.3),
        )

    def make_metric_row():
        elapsed = rng.choice((None, -1, 5, 5, 5, 5, 3_600_000, 3_600_001))
        return (
            make_run_id(),
            make_timestamp(2, range(0, 400, 20)),
            rng.choice(job_names),
            elapsed,
        )

    def make_run_id():
        return maybe_edge_case(rng.randrange(90), (None, 0, 0, 0), 0.4)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        return rows

    job_names = ("load", "Load", "état")
    # Contractors with a steady order history and a spike in the last week, plus one-time buyers.
    order_ages = {
        f"C{70 + burst_size}": [*range(8, 80, 3), *[2] * burst_size]
        for burst_size in (6, 7, 30)
    }
    order_ages |= {f"C{200 + age}": [age] for age in BOUNDARY_DAYS}
    scenario_orders = [
        (
            f"O-{contractor_id}-{index}",
            contractor_id,
            days_ago(age),
            "completed",
            "10.00",
            make_loaded_at(),
        )
        for contractor_id in order_ages
        for index, age in enumerate(order_ages[contractor_id])
    ]
    return {
        "raw_orders": add_duplicates(
            [(*make_order_header(400, 0.1), make_loaded_at()) for _ in range(600)]
        )
        + scenario_orders,
        "raw_order_items": add_duplicates([make_order_item() for _ in range(900)]),
        "raw_contractors": add_duplicates(
            [(*make_contractor(60), make_loaded_at()) for _ in range(130)]
            + [
                (
                    contractor_id,
                    "Steady",
                    "West",
                    "starter",
                    "2023-01-01",
                    make_loaded_at(),
                )
                for contractor_id in order_ages
            ]
        ),
        "order_changes": add_duplicates(
            [(n, *make_order_header(500, 1 / 3), make_timestamp(2)) for n in range(400)]
        ),
        "contractor_updates": add_duplicates(
            [(n, *make_contractor(80), make_timestamp(35)) for n in range(500)]
        ),
        "feature_history": [make_feature_row(n) for n in rng.sample(range(150), 150)],
        "label_requests": [
            (n, make_key("C", 25, 1 / 3), maybe_edge_case(make_boundary_date(), [None]))
            for n in range(200)
        ],
        "job_logs": add_duplicates([make_log_row(n) for n in range(200)]),
        "job_metrics": add_duplicates([make_metric_row() for _ in range(200)]),
        "feed_lines": to_line_rows(EDGE_CASE_BRANCH_FILES)[::-1],
    }
