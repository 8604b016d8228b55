"""Generators for synthetic test tables with deliberately corrupted rows.

Values are sampled from small pools so that nulls, ties, duplicates and ID collisions are common.
"""

from __future__ import annotations

import random
from datetime import timedelta

from shelfline.feeds import DELIVERIES, FEEDS, INVENTORY, ORDERS, PRODUCTS, STORES, Feed
from tests.rows import (
    VALID_LINES,
    make_archived_lines,
    day,
    make_schedule_row,
    header,
    night_after,
    make_receipt,
)

DAYS = 70

_ORDER_IDS = (
    [f"O{number}" for number in range(250)] + ["N/A"] * 40 + ["", "o1", " O2", None]
)
_STORE_IDS = ["S1"] * 6 + ["S2", "S2", "S3", "S4", "s1", "S2 ", "", None]
_SKU_IDS = ["K1"] * 6 + ["K2", "K2", "K3", "K4", "k1", None]
_SUPPLIER_IDS = ["V1"] * 4 + ["V2", "V2", "v1", "", None]
_VALID_INTEGERS = [
    "0",
    "1",
    "5",
    "7",
    "007",
    " 12 ",
    "+30",
    "80",
    "-1",
    "-5",
    "3000000000",
] * 2
_INVALID_INTEGERS = [
    "18.0",
    "1,200",
    "ten",
    "",
    "\t5",
    "5\n",
    "٣",
    "9223372036854775808",
    None,
]
_COSTS = [
    "2.5",
    "40",
    "0",
    "-5.00",
    ".5",
    "5.",
    "1e2",
    " 3 ",
    "₱1,159.67",
    "64,75",
    "1.2.3",
]
_INVALID_COSTS = ["NaN", "Infinity", "1e999", "1d", "0x1p3", ".", "free", "", None]
_INVALID_DATES = [
    "2026-02-30",
    "2026-01-05 ",
    "2026-01-05T00",
    "26-01-05",
    "0000-00-00",
    "",
    None,
]
_EDGE_CASE_DATES = [
    "1900-01-01",
    "2062-3-4",
    "31/31/2026",
    "29-Feb-2026",
    "5-Sept-2026",
    "05/05/2026",
]
_ORDER_STATUSES = ["Delivered"] * 4 + [
    "DELIVERED",
    "delivered ",
    "Pending",
    "in transit",
    "Cancelled",
]
_DELIVERY_STATUSES = ["On Time", "ON TIME", "on time ", "Late", "Late", "", None]
_NAMES = ["Swift", "swift ", 'Ana "Van", Ltd', "Peña", "Peña", "￿", "😀", "", None]
_PRODUCT_NAMES = [
    "Rice 1kg",
    "Oil 1.25l",
    "Cups 12oz (40pcs)",
    "Jam 0g",
    "Tea 300 ML",
    "2 gross",
    "Each",
]


def _random_date(
    rng: random.Random, day_number: int, *extra_formats: str
) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(_INVALID_DATES + _EDGE_CASE_DATES)
    date_format = rng.choice(
        ["{0:%Y-%m-%d}", "{0.year}-{0.month}-{0.day}", *extra_formats]
    )
    return date_format.format(day(day_number + rng.randint(-4, 2)))


def _random_delivery(rng: random.Random, day_number: int) -> list[str | None]:
    def random_delivery_id() -> str | None:
        valid_id = f"DEL-{rng.choice([1, 7, 199, 200, 201, 450])}-{rng.randrange(60)}"
        return rng.choice(
            [valid_id] * 12 + ["xDEL-5", "DEL-DEL-3", "del-4", "DEL-" + "9" * 20, None]
        )

    values = [
        random_delivery_id(),
        rng.choice(_ORDER_IDS),
        _random_date(rng, day_number),
        rng.choice(_NAMES),
    ]
    if rng.random() < 0.3:
        return [rng.choice([None, None, random_delivery_id()]), *values]
    return [*values, rng.choice(_DELIVERY_STATUSES)]


def _random_values(rng: random.Random, feed: Feed, day_number: int) -> list[str | None]:
    if feed is DELIVERIES:
        return _random_delivery(rng, day_number)
    integers = _VALID_INTEGERS + _INVALID_INTEGERS
    costs = _COSTS * 2 + _INVALID_COSTS
    dates = [_random_date(rng, day_number)]
    mixed_dates = [
        _random_date(rng, day_number, "{0:%m/%d/%Y}", "{0:%d/%m/%Y}", "{0:%d-%b-%Y}")
        for _ in range(4)
    ]
    timestamps = [
        f"{day(day_number)} {time_of_day}"
        for time_of_day in ("08:00:00", "09:30:00", "24:00:00", "8:00")
    ]
    pools = {
        ORDERS: [
            _ORDER_IDS,
            _STORE_IDS,
            _SKU_IDS,
            _SUPPLIER_IDS,
            integers,
            costs,
            mixed_dates,
            mixed_dates,
        ]
        + [[*_ORDER_STATUSES, None]],
        INVENTORY: [["I1", "I2", None], _STORE_IDS, _SKU_IDS, dates]
        + [
            [*integers, "wala", "wala", "WALA", "null", "N/A", "n/a"],
            integers,
            [*timestamps, None],
        ],
        PRODUCTS: [
            _SKU_IDS,
            [*_PRODUCT_NAMES, None],
            ["Grain", " grain", "Dairy", None],
            costs,
            integers,
        ]
        + [["unit"]],
        STORES: [_STORE_IDS, _NAMES, ["Alba", "alba", None], ["North", "South", None]]
        + [
            ["Kiosk", None],
            ["2020-9-1", "2020-10-01", "2020-10-1", "soon", None],
            _SUPPLIER_IDS,
        ],
    }
    return [rng.choice(pool) for pool in pools[feed]]


def raw_rows(feed: Feed, size: int, seed: int = 0) -> list[dict]:
    """Generate a feed's raw rows in arrival order, including late-arriving and duplicate rows."""
    rng = random.Random(f"{feed.name}{seed}")
    rows: list[dict] = []
    for _ in range(size):
        day_number = rng.randint(1, DAYS)
        record = dict(
            zip(feed.columns, _random_values(rng, feed, day_number), strict=True)
        )
        if rows and rng.random() < 0.1:
            record = rng.choice(rows)
        delay = timedelta(hours=rng.choice([0, 0, 0, 1, 2, 72, 14 * 24]))
        rows.append(
            record
            | {
                "ingest_date": day(day_number),
                "arrived_at": night_after(day_number) + delay,
            }
        )
    return sorted(rows + rows[: size // 10], key=lambda row: row["arrived_at"])


def _format_csv_line(rng: random.Random, values: list[str | None]) -> str:
    fields = [(value or "").replace("\n", "\r") for value in values]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set(',"') or rng.random() < 0.1
            else field
        )
        for field in fields
    )


def landing_lines(seed: int = 0) -> list[dict]:
    """Generate landing file lines with header drift, malformed CSV, unusual names and invalid paths."""
    rng = random.Random(seed)
    lines = []
    for feed in FEEDS:
        valid_header = header(feed)
        valid_line = VALID_LINES[feed]
        malformed_lines = [
            "",
            " ",
            ",",
            '""',
            '"open,quote',
            'a"b',
            '"a"b',
            "#x\\,y",
            valid_header,
            valid_line + ",x",
        ]
        headers = {
            "plain": valid_header,
            "_marked": "\N{BYTE ORDER MARK}" + valid_header.upper(),
            ".a b+c%20:é": ", ".join(reversed(feed.columns)),
            "part-1": ",".join(["renamed", *feed.columns[2:], "", "extra", "extra"]),
            "quoted": '"' + valid_header,
            "blank": "",
        }
        for file_stem, header_line in headers.items():
            day_number = rng.choice([3, 40, DAYS + 1])
            data_lines = [
                _format_csv_line(rng, _random_values(rng, feed, day_number))
                for _ in range(12)
            ]
            path = f"{feed.name}/{day(day_number):%Y/%m/%d}/{file_stem}.csv"
            body_lines = rng.sample(data_lines + malformed_lines, len(data_lines) + 5)
            lines += make_archived_lines(
                path, header_line, *body_lines, on=DAYS + rng.randint(1, 5)
            )
        lines += make_archived_lines(
            f"{feed.name}/2026/01/09/header-only.csv", valid_header
        )
        lines += make_archived_lines(
            f"{feed.name}/2026/01/09/headless.csv", valid_header, valid_line, valid_line
        )[1:]
    invalid_paths = [
        "orders/2026/02/30/a.csv",
        "orders/2026/1/5/a.csv",
        "orders/2026/01/05/a.txt",
        "orders/2026/01/05/old/a.csv",
        "Orders/2026/01/05/a.csv",
        "returns/2026/01/05/a.csv",
        "../a.csv",
        "",
    ]
    for path in invalid_paths:
        lines += make_archived_lines(path, header(ORDERS), VALID_LINES[ORDERS])
    return lines


def receipts(seed: int = 0) -> list[dict]:
    """Generate receipts with corrections, null or negative quantities, duplicates and unknown delivery IDs."""
    rng = random.Random(seed)
    quantities = [0, 1, 5, 7, 12, 80, 3_000_000_000, -1, None]
    rows = [
        make_receipt(number, _random_delivery(rng, 1)[0], rng.choice(quantities))
        for number in range(1200)
    ]
    return rng.sample(rows + rows[:100], 1300)


def tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    sizes = {ORDERS: 700, DELIVERIES: 700, INVENTORY: 500, PRODUCTS: 30, STORES: 30}
    schedule = [
        make_schedule_row(feed.name, day_number)
        for feed in FEEDS
        for day_number in range(2, DAYS + 3)
        if day_number % 9
    ]
    return {
        **{
            f"raw_{feed.name}": raw_rows(feed, size, seed)
            for feed, size in sizes.items()
        },
        "landing_lines": landing_lines(seed),
        "load_schedule": schedule,
        "delivery_receipts": receipts(seed),
    }
