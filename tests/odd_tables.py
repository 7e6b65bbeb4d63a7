"""Generate a small dataset with a high proportion of edge-case values.

All values are synthetic test data, and many of the strings are intentionally malformed.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import (
    FEED_COLUMNS,
    INPUT_TABLES,
    LOCATION_COLUMNS,
    INTEGER_SCORE_COLUMNS,
)
from tillhouse.sources.inputs import table_path

BLANKS = [None, "", " ", "nan", "NaN", "NAN", "None", "<NA>", " nan", "\t"]
EDGE_CASE_DATES = [
    *("2023-02-30", "2023-13-01", "2024-02-29", "2023-02-29", "0000-01-01", "2023-1-5"),
    *(
        "2022-09-11 00:30:00",
        "2023-03-01 24:00:00",
        "2023-03-01 23:59:60",
        "2023-03-01T10:00:00",
    ),
    *(
        "2023/03/01",
        "03/01/2023",
        "13/01/2023",
        " 2023-03-01 ",
        "\t2023-03-01",
        "2023-03-01\n",
    ),
    *(
        "2023",
        "２０２３-03-01",
        "2023-03-01 10:00",
        "2023-03-01 10:00:00Z",
        "1999-12-31",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "0",
        "-0.004",
        "0.005",
        "1.015",
        "-1.015",
        "500",
        "500.004",
        "1000.01",
        "+2",
        ".5",
        "5.",
    ),
    *(
        "$-3.10",
        "-$3.10",
        "$ 7",
        "1,200",
        "12d",
        "Infinity",
        "1.5e2",
        "1E-2",
        "1.2.3",
        "--5",
    ),
    *(
        " 4 ",
        "\t4",
        "4\n",
        "٣",
        "2 pcs",
        "$",
        "-",
        ".",
        "99999999.994",
        "9999999999.995",
        "1-2",
    ),
]
PRODUCTS = [
    *(
        "Laptop",
        "Laptop",
        "Tablet",
        "h",
        "Phone",
        "earbuds",
        "cof",
        "\tLaptop",
        "\xa0tab ",
    ),
    *(
        "Ｌaptop",
        "Widget",
        'Monitor 27", black\\',
        "two\nlines",
        "Speaker " + "long " * 80,
    ),
]
PAYMENTS = [
    "Credit Card",
    "credit_card",
    "Credit\tCard",
    "pay pal",
    "paypal cashback",
    "Über",
]
STATUSES = [
    "Completed",
    "completed",
    " COMPLETE ",
    "Completed\xa0",
    "Pending",
    "failed",
    "held",
]
SEGMENTS = ["Champions", "At Risk", "At Risk", "Newbies", "Sleeping", "at risk", None]
TIERS = ["Low", "Medium", "High", "low", None]
INTEGER_STRINGS = [
    "3",
    "3.0",
    "+2",
    "-1",
    "007",
    " 91 ",
    "3.",
    "3.5",
    "1e2",
    "2147483648",
    "\t1",
]

LOAD_TIMESTAMPS = [
    datetime(2024, 9, 8, 0, 30) + timedelta(days=40 * n, microseconds=n)
    for n in range(6)
]
OLD_LOAD_TIMESTAMPS = [
    datetime(2021, 1, 1),
    datetime(2021, 7, 1),
    datetime(2021, 7, 1, 2, 30),
] + [datetime(2022, month, 1) for month in (1, 4, 10)]
LOCATIONS = [
    (
        "North",
        "Alden",
        "Freedonia",
        "Midvale",
        "Floor",
        "Kim",
        Decimal("1.5"),
        Decimal("-2"),
    ),
    (
        "South",
        "Alden",
        "Freedonia",
        "Midvale",
        "Floor",
        " Ola\t",
        Decimal("1.5"),
        Decimal("-2"),
    ),
    ("Pier", "Alden", "Sylvania", "West", "Desk", "Kim", Decimal("3"), Decimal("4")),
    (
        "Hill",
        "Zębro",
        "Sylvania",
        "West",
        'Desk, "B"',
        "Unknown",
        Decimal("5"),
        Decimal("6"),
    ),
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table to Parquet from row dictionaries. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int, rows: int = 600) -> str:
    """Write all input tables, sized for about ``rows`` transactions, and return the directory."""
    generator = _EdgeCaseGenerator(seed, rows)
    branches = [dict(zip(LOCATION_COLUMNS, location)) for location in LOCATIONS]
    incomplete_branch = {**branches[1], "city": None, "manager": None}
    branch_by_product = {
        "Laptop": "North",
        "Tablet": "South",
        "Headphones": "Hill",
        "Other": " Stall ",
    }
    tables = {
        "raw_transactions": [
            generator.transaction() | {"src_seq": n} for n in generator.sequence(rows)
        ],
        "export_lines": generator.export_lines(),
        "stage_transactions": [
            generator.staged_transaction(n) for n in generator.sequence(rows)
        ],
        "stage_rfm": [generator.score(n) for n in generator.sequence(rows // 2)],
        "fact_transactions": [
            generator.fact(n) for n in range(rows // 2, rows + rows // 2)
        ],
        "dim_customer": [generator.version(key) for key in generator.version_keys],
        "dim_product": [
            {"product_id": key, "product_name": name}
            for key, name in enumerate(
                ["Laptop", "Tablet", "Radio", "Headphones"], start=1
            )
        ],
        "dim_branch": [
            {"branch_id": key, **location}
            for key, location in enumerate(
                [*branches[:3], incomplete_branch, incomplete_branch, branches[0]], 1
            )
        ],
        "branch_directory": branches,
        "product_branches": [
            {"product_name": p, "branch": b} for p, b in branch_by_product.items()
        ],
        "access_grants": [generator.grant() for _ in range(25)],
    }
    return write_tables(data_dir, tables)


class _EdgeCaseGenerator:
    def __init__(self, seed: int, rows: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.rows = rows
        self.version_keys = [2**40 + n for n in range(rows // 4 + 1)]

    def sequence(self, size: int) -> list[int]:
        return self.random.sample(range(-size, 5 * size), size)

    def mostly(self, default: object, edge_cases: list) -> object:
        return default if self.random.random() < 0.7 else self.pick(edge_cases)

    def identifier(self, prefix: str, max_id: int) -> str | None:
        base_id = f"{prefix}{self.random.randrange(max_id + 1)}"
        variants = [
            base_id.lower(),
            f" {base_id}",
            f"{base_id} ",
            f"é{base_id}",
            base_id + "x" * 120,
        ]
        return self.mostly(base_id, variants * 2 + BLANKS)

    def customer(self) -> str | None:
        return self.mostly(self.identifier("C", self.rows // 10), ["C0"])

    def moment(self) -> datetime:
        hours = self.pick([0, 0, 13])
        return datetime(2020, 11, 1) + timedelta(
            days=15 * self.random.randrange(110), hours=hours
        )

    def transaction(self) -> dict:
        price = f"{self.random.randrange(1, 150_000) / 100:.2f}"
        return {
            "transaction_id": self.identifier("T", self.rows),
            "transaction_date": self.mostly(
                str(self.moment()), EDGE_CASE_DATES + BLANKS
            ),
            "customer_id": self.customer(),
            "product_name": self.mostly(self.pick(PRODUCTS), PRODUCTS + BLANKS),
            "quantity": self.mostly(
                self.pick(["1", "2.0", "-1"]), EDGE_CASE_NUMBERS + BLANKS
            ),
            "price": self.mostly(price, EDGE_CASE_NUMBERS + BLANKS),
            "payment_method": self.mostly(self.pick(PAYMENTS), BLANKS),
            "transaction_status": self.mostly(self.pick(STATUSES), STATUSES + BLANKS),
        }

    def place(self) -> dict:
        location = dict(zip(LOCATION_COLUMNS, self.pick(LOCATIONS)))
        overrides = [
            {"branch": None},
            {"branch": " North "},
            {"city": None},
            {"city": ""},
        ]
        overrides += [
            {"manager": "Noor"},
            {"lat": None},
            {"city": None, "manager": None},
        ]
        return location | self.mostly({}, overrides)

    def staged_transaction(self, src_seq: int) -> dict:
        load_metadata = {
            "src_seq": src_seq,
            "loaded_at": self.pick(LOAD_TIMESTAMPS[1:]),
        }
        return self.transaction() | self.place() | load_metadata

    def score(self, src_seq: int) -> dict:
        return {
            "src_seq": src_seq,
            "loaded_at": self.pick(LOAD_TIMESTAMPS[:-1]),
            "customer_id": self.customer(),
            **{
                name: self.mostly("2", INTEGER_STRINGS + BLANKS)
                for name in INTEGER_SCORE_COLUMNS
            },
            "monetary": self.pick([*EDGE_CASE_NUMBERS, "1.00005", "1" * 12, None]),
            "segment": self.mostly(self.pick(SEGMENTS), [" At Risk", "", "s" * 51]),
            "value_tier": self.mostly(self.pick(TIERS), ["High ", " "]),
        }

    def version(self, customer_sk: int) -> dict:
        return self.place() | {
            "customer_sk": customer_sk,
            "customer_id": self.mostly(
                f"C{self.random.randrange(self.rows // 12 + 1)}", ["C0"]
            ),
            "recency": self.pick([None, -1, 29, 30, 31, 60, 61, 90, 91, 400]),
            "monetary": self.pick(
                [None, Decimal(5), Decimal(5), Decimal("-1"), Decimal("9.0001")]
            ),
            "value_tier": self.pick(TIERS),
            "segment": self.pick(SEGMENTS),
            "valid_from": self.pick(OLD_LOAD_TIMESTAMPS),
            "valid_to": self.pick(
                [None, None, datetime(2030, 1, 1), *OLD_LOAD_TIMESTAMPS]
            ),
            "is_current": self.pick([True, False]),
        }

    def fact(self, transaction_number: int) -> dict:
        price = Decimal(self.random.randrange(10_000, 20_000)) / 100
        edge_case_prices = [Decimal(0), price * 10, -price, Decimal("9999999999.99")]
        return self.place() | {
            "transaction_id": f"T{transaction_number}",
            "transaction_date": self.mostly(self.moment(), OLD_LOAD_TIMESTAMPS),
            "customer_sk": self.mostly(
                self.pick(self.version_keys),
                [None, 2**40, 2**40, self.version_keys[-1] + 1],
            ),
            "product_id": self.pick([1, 1, 2, 2, 4, 5]),
            "branch_id": self.pick([None, 1, 2, 3, 4, 5, 6, 7]),
            "quantity": self.mostly(
                Decimal(1), [Decimal("0.25"), Decimal(-2), Decimal(500)]
            ),
            "price": self.mostly(price, edge_case_prices),
            "transaction_status": self.mostly(
                "Completed", ["Pending", "Failed", "completed"]
            ),
        }

    def grant(self) -> dict:
        return {
            "user_name": f"user{self.random.randrange(14)}",
            "role_name": self.mostly(
                "Operations Manager", ["Director", "director", "Guest", None]
            ),
            "city": self.pick([None, None, "Alden", "Zębro"]),
            "branch": self.pick([None, None, "North", "South"]),
        }

    def export_lines(self) -> list[dict]:
        headers = {
            "plain.csv": ",".join(FEED_COLUMNS),
            "may 5% + more/é.csv": '\ufeff"Price", Transaction Id\t,note,price ,CUSTOMER_ID',
            "_single.csv": "quantity",
            "broken.csv": 'transaction_id,"price',
        }
        fields = [
            "7",
            " padded ",
            '"a,b"',
            '"say ""hi"""',
            '""',
            "",
            "nan",
            '"None"',
            "b\\",
            "é",
        ]
        lines = [{"file_name": "empty.csv", "line_no": 1, "line_text": "price"}]
        for name, header in headers.items():
            file_lines = [header]
            for _ in range(self.rows // 10):
                line = ",".join(self.random.choices(fields, k=header.count(",") + 1))
                file_lines.append(
                    self.mostly(line, ["", " ", f"{line},", f'{line}"', f'x"{line}'])
                )
            lines += [
                {"file_name": name, "line_no": 3 * n - 4, "line_text": text}
                for n, text in enumerate(file_lines)
            ]
        return self.random.sample(lines, len(lines))
