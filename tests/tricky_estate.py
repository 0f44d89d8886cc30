"""Generate a small synthetic multi-venue dataset with many ties, boundary values and invalid rows."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from typing import Any

# Site ID -> menu size. The sizes cover both sides of each threshold where the popularity quantile changes.
MENU_SIZES = {
    1: 11,
    2: 29,
    3: 30,
    4: 79,
    5: 80,
    6: 1,
    7: 2,
    8: 6,
    9: 0,
    10: 16,
    11: 5,
    12: 21,
    13: 4,
    -4: 3,
    2**40: 7,
}
UNLISTED_VENUE = 11
VENUE_WITHOUT_SALES = 7
DATE_ONLY_VENUE = 8
IDLE_VENUE = 99
CLEAN_VENUES = (1, 2, 3, 4, 5, 6, 7, 8, 11, -4, 2**40)

EDGE_CASE_NAMES = [
    "Café",
    "Cafe\u0301",
    "点心",
    "🍜 Noodles",
    "\uff5e Wave",
    'The "Big" One, (large)',
    "Two\nLines",
    "Two\r\nLines",
    "back\\slash's ${pie}",
    "#1 Special",
    "Long " + "very " * 230 + "name",
]
CATEGORIES = [
    "Mains",
    "MAIN DISHES",
    " entrees\t",
    "Starters",
    "Apetizers",
    "Sweets",
    "sides",
    "Drinks\xa0",
    "Drnks",
]
EDGE_CASE_CATEGORIES = [
    "small-plates",
    "kids' corner",
    "点心",
    "Main Courses",
    "waste",
    "2for1",
    "Sliders",
]
PRICES = [
    "4",
    "5",
    "8",
    "10",
    "10",
    "12.50",
    "20",
    "3",
    "6",
    "0.30",
    "£10.00",
    "EUR 5",
    " 1e1 ",
]
EDGE_CASE_PRICES = ["0", "-2", "£1,250.00", "14,50", ".5", "100", "1"]
COST_RATIOS = [0.2, 0.25, 0.3, 0.3, 0.31, 0.33, 0.35, 0.4, 0.5]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "nan",
    "inf",
    "tbc",
    "1-2",
    "1e9",
    "١٢",
    "0x10",
    "1d",
    "1_0",
    ".",
]
QUANTITIES = ["1"] * 8 + ["2", "2", "3", "5", "10", "2.0", "2.7", "1e1", "+1", "\xa02"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "########",
    "2024-02-30",
    "2024-3-9",
    "13/13/2024",
    "2024-03-09 24:00:00",
    "2024-03-09 10:00:00Z",
]
TIMESTAMP_FORMATS = ["%Y-%m-%d %H:%M:%S"] * 5 + [
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d %H:%M",
    " %m/%d/%Y %H:%M",
    "%d/%m/%Y",
    "%Y-%m-%d",
]
# 2024-03-10 02:30 does not exist in the tests' time zone (DST gap).
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(1970, 1, 1),
    datetime(2042, 3, 31, 23, 59, 59),
]

FILE_HEADERS = {
    "menu": [
        ["Item", "Category", "Price", "Cost"],
        ["Recipe Cost", "Notes", "item_name", "Sell Price", "category", "Price"],
    ],
    "sales": [["Date", "Item Name", "Qty"], ["qty", "order_datetime", "", "Item"]],
    "waste": [["Menu Item", "Qty"], ["Item", "Waste Qty", "Notes"], ["Item", " Qty"]],
    "pos": [
        [
            "Order ID",
            "Customer ID",
            "Category",
            "Item",
            "Price",
            "Quantity",
            "Order Total",
            "Order Date",
            "Payment Method",
        ],
        [" ITEM\xa0", "price", "Price", "order date", "Notes"],
    ],
    "foreign": [
        ["Order ID", "Order Date", "Product Name", "Course", "Units", "Line Total"],
        ["txn_at", "Description", "Price Each"],
        ["Timestamp", "Dish", "Amount (£)", "Qty."],
        ["created", "Menu Entry", "Cuisine", "Count", "Revenue"],
        ["Order No", "Time", "Item", "Total"],
        ["Date", "Units"],
    ],
}


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.menus = {
            site: self.random.sample(
                EDGE_CASE_NAMES + [f"Dish no {n}" for n in range(size)], size
            )
            for site, size in MENU_SIZES.items()
        }

    def rarely(self, probability: float, edge_cases: list, default: Any) -> Any:
        return self.pick(edge_cases) if self.random.random() < probability else default

    def moment(self) -> datetime:
        day_offset = timedelta(
            days=self.pick([0, 1, 2, 3, 4, 5, 6, 30, 31, 100, 101, 290])
        )
        return (
            datetime(2024, 1, 1)
            + day_offset
            + timedelta(
                hours=self.random.randrange(24), seconds=self.pick([0, 0, 1, 3599])
            )
        )

    def time_text(self, site: int) -> str | None:
        timestamp_format = (
            "%Y-%m-%d" if site == DATE_ONLY_VENUE else self.pick(TIMESTAMP_FORMATS)
        )
        text = self.rarely(0.01, EDGE_CASE_TIMESTAMPS, self.moment()).strftime(
            timestamp_format
        )
        return self.rarely(
            0.01 if site in CLEAN_VENUES else 0.1, INVALID_TIMESTAMPS, text
        )

    def name(self, site: int) -> str | None:
        item_name = self.pick(self.menus[site] or ["Stray"])
        return self.rarely(
            0.12,
            [
                None,
                "",
                " ",
                f"\t{item_name}\u3000",
                item_name.upper(),
                item_name[1:],
                f"{item_name}xy",
            ],
            item_name,
        )

    def terms(self, tidy: bool) -> dict[str, str | None]:
        price = self.rarely(0.06, EDGE_CASE_PRICES, self.pick(PRICES))
        cost = f"{float(price.strip('£EUR ').replace(',', '')) * self.pick(COST_RATIOS):.3f}"
        error_rate = 0 if tidy else 0.1
        return {
            "category": self.rarely(
                error_rate,
                [None, "", "\xa0"],
                self.rarely(0.15, EDGE_CASE_CATEGORIES, self.pick(CATEGORIES)),
            ),
            "sell_price": self.rarely(error_rate, INVALID_NUMBERS, price),
            "cost_per_unit": self.rarely(
                2 * error_rate,
                INVALID_NUMBERS,
                self.rarely(0.1, ["0", "-1", "2.295", "1.985", "25"], cost),
            ),
        }

    def menu_rows(self, site: int) -> list[dict]:
        names = self.menus[site] + (
            []
            if site in CLEAN_VENUES
            else [self.name(site) for _ in self.menus[site][:6]]
        )
        return [
            {"item_name": name, **self.terms(site in CLEAN_VENUES)} for name in names
        ]

    def order_lines(self, site: int) -> list[dict]:
        count = 0 if site == VENUE_WITHOUT_SALES else 5 * len(self.menus[site]) + 4
        return [
            {
                "order_id": self.rarely(0.1, [None], self.random.randrange(count)),
                "order_datetime": self.time_text(site),
                "item_name": self.name(site),
                "qty": self.rarely(
                    0.05,
                    ["0", "-1", "0.5", "-0.0", *INVALID_NUMBERS],
                    self.pick(QUANTITIES),
                ),
                "staff_id": self.rarely(
                    0.1, [None], site * 10 + self.random.randrange(5)
                ),
                "received_at": self.moment(),
            }
            for _ in range(count)
        ]

    def waste_log(self, site: int) -> list[dict]:
        quantities = ["1", "1", "2", "3", "0.5", "2.5", "1.25", "11"]
        return [
            {
                "waste_date": self.pick([None, date(2024, 1, 2)]),
                "item_name": self.name(site),
                "waste_qty": self.rarely(
                    0.1,
                    ["-3", "100", "101", *INVALID_NUMBERS[:6]],
                    self.pick(quantities),
                ),
            }
            for _ in range(0 if site == 2 else len(self.menus[site]) + 1)
        ]

    def staff_roster(self, site: int) -> list[dict]:
        names = ["Ada", "Ada", "Bo ", None]
        return (
            []
            if site == 3
            else [
                {"staff_id": site * 10 + i, "staff_name": name}
                for i, name in enumerate(names)
            ]
        )

    def bookings(self, site: int) -> list[dict]:
        return [
            {
                "booking_datetime": self.rarely(
                    0.1, [None, *EDGE_CASE_TIMESTAMPS], self.moment()
                ),
                "covers": self.pick([None, 0, 2, 2, 4, 60]),
                "booking_source": self.pick([None, "Website", "Jo's ${desk}"]),
                "status": self.pick(
                    [
                        None,
                        "",
                        "Arrived",
                        "show",
                        "No-show",
                        "no_show",
                        " CANCELLED ",
                        "canceled",
                    ]
                ),
            }
            for _ in range(0 if site == 4 else 9)
        ]

    def pos_export(self, site: int) -> list[dict]:
        def make_row() -> dict:
            name = (
                self.pick(self.menus[site][:8] or ["Stray"])
                if site in CLEAN_VENUES
                else self.name(site)
            )
            return {
                "item": self.rarely(0.05, [None, " NaN ", ""], name),
                "category": self.rarely(
                    0.05,
                    [None, "nan", " "],
                    (CATEGORIES + EDGE_CASE_CATEGORIES)[len(name or "") % 16],
                ),
                "price": self.rarely(
                    0.2,
                    [*INVALID_NUMBERS, "£4.00"],
                    self.pick(["4", "4.50", "1.015", "1.025", "10", "0", "-2"]),
                ),
                "quantity": self.rarely(
                    0.2,
                    INVALID_NUMBERS,
                    self.pick(["1", "2", "3.0", "2.5", "3.5", "0", "-1"]),
                ),
                "order_total": self.rarely(
                    0.2, INVALID_NUMBERS, self.pick(["10", "2.03", "0", "-4", "11.25"])
                ),
                "order_date": (
                    None if site == VENUE_WITHOUT_SALES else self.time_text(site)
                ),
            }

        return [make_row() for _ in range(40)]

    def menu_changes(self, site: int) -> list[dict]:
        return [
            {
                "change_type": self.rarely(
                    0.1,
                    [None, "Upsert", "rename"],
                    self.pick(["upsert", "upsert", "delete"]),
                ),
                "item_name": self.name(site),
                **self.terms(tidy=False),
                "effective_at": self.rarely(
                    0.3,
                    [None, datetime(2024, 1, 2), datetime(2024, 2, 1)],
                    self.moment(),
                ),
                "received_at": self.moment(),
            }
            for _ in range(25)
        ]

    def item_labels(self, site: int) -> list[dict]:
        return [
            {
                "item_name": self.name(site),
                "tags": self.pick([None, [], ["mains"], ["high_waste_risk", None]]),
                "expected_quadrant": self.pick(
                    [None, "Star", "Dog", "star", "Plowhorse"]
                ),
                "is_opportunity": self.pick([None, True, False]),
                "is_risk": self.pick([None, True, False]),
            }
            for _ in range(0 if site == 1 else len(self.menus[site]) // 2 + 1)
        ]

    def field(self, site: int, header: str, item_name: str | None) -> str | None:
        def header_contains(*keywords: str) -> bool:
            return any(keyword in header.lower() for keyword in keywords)

        if header_contains("date", "time", "txn", "created"):
            return self.time_text(site)
        if header_contains("item", "product", "description", "dish", "entry"):
            return item_name or self.name(site)
        if header_contains("category", "course", "cuisine"):
            return self.terms(site in CLEAN_VENUES)["category"]
        if header_contains("qty", "quantity", "units", "count"):
            return self.rarely(
                0.1, ["0", "-2", "1.5", None, "x"], self.pick(QUANTITIES)
            )
        return self.pick(
            ["4", "2.03", "10"]
            if item_name
            else ["4", "2.03", "10", "-4", "-2.03", "-10", "0", None, "£3"]
        )

    def upload(self, site: int, kind: str) -> bytes:
        header = self.pick(FILE_HEADERS[kind])
        item_names = (
            self.menus[site] if kind == "menu" else [None] * self.pick([0, 12, 30, 30])
        )
        file_buffer = io.StringIO()
        line_terminator = self.pick(["\n", "\r\n"])
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        for record in [
            header,
            *(
                [self.field(site, column, item_name) for column in header]
                for item_name in item_names
            ),
        ]:
            fields = (
                record
                if record is header
                else self.rarely(0.04, [record[:-1], [*record, ""], [""], []], record)
            )
            line_buffer = io.StringIO()
            csv.writer(line_buffer, quoting=quoting).writerow(fields)
            file_buffer.write(
                line_buffer.getvalue().removesuffix("\r\n") + line_terminator
            )
        content = file_buffer.getvalue().removesuffix(self.pick([line_terminator, ""]))
        return content.encode(
            self.pick(["utf-8", "utf-8", "utf-8-sig", "latin-1"]), errors="replace"
        )

    def landing_files(self, site: int) -> list[dict]:
        return [
            {
                "file_kind": kind,
                "file_name": self.rarely(
                    0.1, ["export.csv.tmp", "EXPORT.CSV"], f"{kind} (1).csv"
                ),
                "file_bytes": self.rarely(
                    0.06,
                    [b"", b"\n\r\n", b"<html>Session ended.</html>\n"],
                    self.upload(site, kind),
                ),
            }
            for kind in [*FILE_HEADERS, "sales", "foreign"]
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every raw table, keyed by table name. The output is deterministic for a given seed."""
    generator = _RowGenerator(seed)
    sites = [site for site in (*MENU_SIZES, IDLE_VENUE) if site != UNLISTED_VENUE]
    tables = {
        "venues": [
            {
                "site_id": site,
                "venue_name": generator.pick(
                    ["Plain Inn", *EDGE_CASE_NAMES[:9], "<b>Bar|Grill</b>"]
                ),
                "venue_type": generator.pick([None, "", "bistro", "bistro"]),
                "currency": generator.pick([None, "GBP", "GBP", "GBP", "EUR"]),
            }
            for site in sites
        ]
    }
    for table_name in (
        "menu_rows",
        "staff_roster",
        "pos_export",
        "item_labels",
        "landing_files",
    ):
        tables[table_name] = [
            {"site_id": site, **row}
            for site in MENU_SIZES
            for row in getattr(generator, table_name)(site)
        ]
    dedup_keys = {
        "order_lines": "line_id",
        "waste_log": "waste_id",
        "bookings": "booking_id",
        "menu_changes": "change_id",
    }
    for table_name, id_col in dedup_keys.items():
        rows = [
            {"site_id": site, **row}
            for site in MENU_SIZES
            for row in getattr(generator, table_name)(site)
        ]
        rows = [{id_col: row_id, **row} for row_id, row in enumerate(rows, 1)]
        rows += generator.random.choices(rows, k=len(rows) // 10)
        tables[table_name] = generator.random.sample(rows, len(rows))
    return tables
