"""Builders for small marketplace test datasets. All records, names and places are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from latewatch.sources import schemas
from latewatch.sources.schemas import TableSchema

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, TableSchema)
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.SAVED_RUNS.types["importances"]: pa.list_(
        pa.struct({"feature": pa.string(), "importance": pa.float64()})
    ),
}

NOON = datetime(2024, 1, 6, 12)
STATES = ["AA", "AA", "BB", "CC", "aa", "", "ZZ", "UNK", None]
CITIES = [
    "Porto Azul",
    "\tporto azul\xa0",
    "PORTO AZUL",
    "São  Tal",
    "Sa\u0303o Tal",
    'a, "b"\r\nc',
    " ",
    "",
    None,
]
ZIPS = [1, 2, 3, 4, 5, 6, 7, 9000, 10000, 77, None]


def write_parquet_file(path: Path, table: TableSchema, rows: list[tuple]) -> None:
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in table.types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(table.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    for name, table in TABLES.items():
        write_parquet_file(data_dir / f"{name}.parquet", table, tables.get(name, []))
    return str(data_dir)


def order(
    order_id, customer_id="c1", status="delivered", bought=NOON, transit=3.0, lead=10.0
) -> tuple:
    """Build an order row.

    `transit` and `lead` are the days from purchase to actual and estimated delivery. None gives a null timestamp.
    """

    def add_days_to_purchase(days):
        return None if days is None else (bought or NOON) + timedelta(days=days)

    return (
        order_id,
        customer_id,
        status,
        bought,
        *map(add_days_to_purchase, (0.1, transit and transit / 2, transit, lead)),
    )


def make_update(
    update_id: int, day: int, order_row: tuple, late_days: int = 0
) -> tuple:
    """Build an order update that occurs on the given day of the feed and arrives `late_days` days later."""
    event_time = datetime(2025, 1, 1) + timedelta(days=day)
    return update_id, event_time, event_time + timedelta(days=late_days), *order_row


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    choice = rng.choice

    # Two zip prefixes straddle the antimeridian, one is at the pole and one has no valid latitude.
    centres = {
        1: (-23, -46),
        2: (-23.25, -46.25),
        3: (-22, -43),
        4: (10, 179.75),
        5: (10, -179.75),
        6: (89.75, 20),
    }
    centres |= {9000: (-15, -48), 10000: (-24, -47)}
    geolocation = [
        (
            prefix,
            lat + rng.randrange(-8, 8) / 64,
            lng + rng.randrange(-8, 8) / 64,
            choice(CITIES),
            choice(STATES[:6]),
        )
        for prefix, (lat, lng) in centres.items()
        for _ in range(9)
    ]
    geolocation += geolocation[:5] + [
        (7, None, -40.0, None, None),
        (7, math.nan, -41.0, None, None),
        (1, math.inf, -math.inf, "Porto Azul", "AA"),
        (3, 95.0, 200.0, "Longe", "BB"),
        (None, 1.0, 1.0, "Vazia", "DD"),
        (None, None, None, "Vazia", "EE"),
        (None, None, None, None, None),
    ]
    customers = [
        (
            f"c{n}",
            choice(["u1", "u2", f"u{n}", None]),
            choice(ZIPS),
            choice(CITIES),
            choice(STATES),
        )
        for n in range(60)
    ]
    sellers = [
        (f"s{n}", choice([1, 1, 5, 7, 10000, 77, None]), choice(CITIES), choice(STATES))
        for n in range(14)
    ]

    # Includes a holiday, a time in the daylight saving gap and a timestamp with microseconds.
    edge_case_timestamps = [
        datetime(2024, 12, 25),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 4, 1, 30, 0, 123456),
        None,
    ]

    def generate_order(order_id: str) -> tuple:
        return order(
            order_id,
            choice(
                ["c3"] * 30 + [customer[0] for customer in customers] + ["nobody", None]
            ),
            choice(
                ["delivered"] * 20
                + ["Delivered", "delivered ", "shipped", "created", "canceled", None]
            ),
            choice(
                edge_case_timestamps
                + [NOON + timedelta(hours=rng.randrange(9000))] * 12
            ),
            choice(
                [None, -1 / 86400, 0, 10, 10 + 1 / 86400, 400]
                + [rng.randrange(1, 1500) / 100] * 14
            ),
            choice([None, -1, 0, 10, 10, 10] + [rng.randrange(5, 25)] * 14),
        )

    orders = [generate_order(f"o{n}") for n in range(400)]
    updates = [
        make_update(
            3 * n,
            rng.randrange(20),
            generate_order(choice(["o1", f"o{rng.randrange(370, 450)}"])),
            choice([0, 0, 30]),
        )
        for n in range(240)
    ]
    raw_zip_inputs = [
        "1",
        " 0002 ",
        "zip 9,000",
        "5",
        "7",
        "1-010",
        "١",
        "9" * 30,
        "",
        None,
    ]
    requests = [
        (
            f"r{n}",
            NOON + timedelta(minutes=n),
            choice([None, math.nan, math.inf, -1.0] + [0.0, 7.5, 20.0] * 8),
            choice([None, 24, -1] + [0, 9, 23] * 8),
            choice([None, 2] + [0, 1] * 10),
            choice([None, "monday"] + ["Friday", "Sunday"] * 10),
            choice([None, "March"] + ["Mar", "Dec"] * 10),
            choice([*STATES, "DD", "EE", "QQ"]),
            choice(raw_zip_inputs),
            choice([*STATES, "EE"]),
            choice(CITIES),
            choice(raw_zip_inputs),
        )
        for n in range(200)
    ]
    scores = [
        (
            order_id,
            model,
            feature_set,
            ("validation", "test", "test", "Test")[n % 4],
            probability,
        )
        for model in ("Logistic Regression", "Gradient Boosted Trees")
        for feature_set in ("Without Distance", "With Distance")
        for n, (order_id, *_) in enumerate(orders)
        for probability in [
            choice(
                [
                    None,
                    math.nan,
                    -1.0,
                    1.5,
                    0.0,
                    0.1,
                    0.25,
                    0.58,
                    0.66,
                    0.75,
                    1.0,
                    rng.random(),
                ]
            )
        ]
        if rng.random() < 0.9
    ]
    entry = {
        "model_name": "M",
        "feature_set": "F",
        "f1_score": 0.25,
        "true_positive": 3,
    }
    leaderboards = [
        json.dumps(
            [
                entry | {"threshold": None},
                entry | {"threshold": 0.3, "decision_threshold": 0.4},
            ]
        ),
        json.dumps([entry | {"decision_threshold": 0.4}, {}], indent=2),
        json.dumps([entry]),
        json.dumps([entry])[:-1],
        json.dumps(entry),
        "[]",
        "",
        None,
    ]
    importances = [
        {
            "feature": choice(["a", "B", "é", None]),
            "importance": choice([0.0, 0.5, math.nan, None]),
        }
        for _ in range(60)
    ]
    best_models = ["M | F", "M | F", "m | f", None]
    thresholds = [None, None, math.nan, 0.2]
    runs = [
        (
            n,
            NOON,
            choice(best_models),
            choice(thresholds),
            leaderboard_json,
            choice([importances, [], None]),
        )
        for n, leaderboard_json in enumerate(leaderboards * 4)
    ]
    return {
        "geolocation": geolocation,
        "shop_customers": customers,
        "shop_sellers": sellers,
        "shop_orders": orders,
        "order_updates": updates + updates[:20],
        "scenario_requests": requests + requests[:1] * 40,
        "score_log": scores
        + scores[:50]
        + [("o5", "Untuned", "With Distance", "test", 0.5)],
        "saved_runs": runs,
        "holiday_calendar": [
            (date(2024, 12, 25), "Feast", None),
            (date(2024, 12, 25), "Second Feast", None),
            (date(2024, 3, 10), "State Day", "AA"),
        ],
    }
