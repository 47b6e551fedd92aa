"""Small raw tables sampled from short lists of edge-case values, so nulls, ties and duplicates are frequent.

All names, keys and malformed lines are synthetic.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from smeltery.sources.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMER_DELTA,
    CUSTOMERS,
    DEMOGRAPHICS,
    ERASURE_REQUESTS,
    EXTRACT_LINES,
    INBOX_LINES,
    LOCATIONS,
    PRODUCT_DELTA,
    PRODUCTS,
    SALES,
    SALES_DELTA,
)

Row = tuple[Any, ...]

IDS = [None, -1, 7, 7, 7, 2**40, *range(10, 24)]
NUMBERS = [
    None,
    "",
    " ",
    "K1",
    "K1",
    "k1 ",
    " K1",
    *(f"K{number}" for number in range(2, 12)),
]
FIRST_NAMES = [None, "", "Ana", "Ana", " ana ", "Anna", "Än𝒶", "Äna", "\tAna"]
LAST_NAMES = [None, "Bo", "Bo", "BO", "Bok", 'O"B\u00a0']
CREATE_DATES = [
    None,
    date(1500, 3, 1),
    date(2020, 2, 29),
    date(2020, 2, 29),
    date(2020, 3, 1),
    date(2024, 12, 31),
]
PRODUCT_KEYS = [
    "KI-FU-FU-70001-230",
    "ki-fu-fu-70001-230 ",
    "AA-BB-P1",
    "CC-DD-P1",
    "AA-B",
    *(f"AA-BB-P{number}" for number in range(2, 7)),
    "ZZ-ZZ-P7",
]
START_TIMESTAMPS = [
    None,
    datetime(2020, 1, 1),
    datetime(2020, 1, 1, 9, 30),
    datetime(2022, 6, 1),
    datetime(2024, 2, 29),
]
SALES_PRODUCT_NUMBERS = [
    None,
    "",
    " P1",
    "P2-OLD",
    "p2 ",
    *["FU-70001-230", "P1", "P2", "P3", "P4"] * 4,
    "P5",
    "P7",
]
INT_DATES = [None, 0, -1, 2023011, 20230230, 20231301, 10000101, 99991231]
INT_DATES += [20210315, 20220315, 20220601, 20231231, 20240229, 20240705, 20241102] * 2
MEASURES = [None, 0, -3, -20, 1, 2, 2, 10, 10, 20, 25, 1000, 100_000]

CUSTOMER_VALUES = [
    IDS,
    NUMBERS,
    FIRST_NAMES,
    LAST_NAMES,
    [None, "S", " m", "Single"],
    [None, "F", "m ", "Male"],
    CREATE_DATES,
]
PRODUCT_VALUES = [
    [None, *range(1, 20)],
    PRODUCT_KEYS,
    [None, "Trail Tent", " Road Lamp "],
    [None, -5, 0, 12, 40],
    [None, "M ", "r", " S", "T", "X"],
    START_TIMESTAMPS,
    START_TIMESTAMPS,
]
SALES_VALUES = [
    [None, " W1", "w1 ", *["W1"] * 8, *(f"W{number}" for number in range(2, 26))],
    SALES_PRODUCT_NUMBERS,
    [*IDS, 7, 7, 7, 7, 30, 31, 99],
    *[INT_DATES] * 3,
    *[MEASURES] * 3,
]

# For each table: the candidate values of each column and the number of rows to sample.
TABLE_SPECS = {
    CUSTOMERS: (CUSTOMER_VALUES, 50),
    PRODUCTS: (PRODUCT_VALUES, 40),
    SALES: (SALES_VALUES, 400),
    DEMOGRAPHICS: (
        [
            [*NUMBERS, "NASK1", "nasK2", "NASNASK3", "NAS"],
            [
                None,
                date(1980, 5, 5),
                date(1980, 5, 5),
                date(2025, 1, 1),
                date(2025, 1, 2),
            ],
            [None, "", "F", " female", "MALE ", "x"],
        ],
        24,
    ),
    LOCATIONS: (
        [
            [*NUMBERS, "K-1", "-K-2-", "K–3", "K99"],
            [None, " ", "de", " USA", "US", "chile", "Chile "],
        ],
        20,
    ),
    CATEGORIES: (
        [
            [None, "AA_BB", "aa_bb ", "CC_DD", "KI_FU", "UN_US"],
            [None, "Camp", " Camp"],
            [None, "Tents"],
            ["Yes", "no "],
        ],
        7,
    ),
    CUSTOMER_DELTA: ([[*IDS, 30, 31], *CUSTOMER_VALUES[1:]], 25),
    PRODUCT_DELTA: (
        [PRODUCT_VALUES[0], [*PRODUCT_KEYS[:6], None, "AA-BB-P9"], *PRODUCT_VALUES[2:]],
        14,
    ),
    SALES_DELTA: ([[None, "w1", "W2 ", "W3", "W90", "W91"], *SALES_VALUES[1:]], 20),
}

DELIVERY_DATES = (date(2024, 10, 31), date(2024, 11, 30), date(2024, 12, 31))


def format_source_line(row: Sequence[Any]) -> str:
    """Format a row as a comma-separated source line, with nulls as empty fields."""
    return ",".join("" if value is None else str(value) for value in row)


def _generate_rows(table: str, rng: random.Random) -> list[Row]:
    column_values, row_count = TABLE_SPECS[table]
    rows = [
        tuple(rng.choice(values) for values in column_values) for _ in range(row_count)
    ]
    return rows + rows[: row_count // 8]


def _archive(rng: random.Random) -> list[Row]:
    """Generate extract lines. Delivery 2 has a sales file over the error threshold; delivery 3 has no locations."""
    archive = [(DELIVERY_DATES[0], "unknown_source", 1, 2, "a,b")]
    for delivery_date in DELIVERY_DATES:
        for table, schema in BRONZE_SCHEMAS.items():
            if (delivery_date, table) == (DELIVERY_DATES[2], LOCATIONS):
                continue
            valid_lines = [
                format_source_line(row) for row in _generate_rows(table, rng)
            ]
            header = format_source_line(schema.names).upper()
            malformed_lines = [
                "",
                "  ",
                "\t",
                header,
                valid_lines[0] + ",",
                valid_lines[1].replace(",", ";"),
                valid_lines[2] + "x" * 51,
            ]
            second_file = valid_lines[1::2] + ["too,few"] * (
                11 if (delivery_date, table) == (DELIVERY_DATES[1], SALES) else 0
            )
            first_file = [
                header,
                *malformed_lines,
                *valid_lines[::2],
                valid_lines[3] + "\r",
            ]
            archive += [
                (delivery_date, table, 1, line_number, line)
                for line_number, line in enumerate(first_file, start=1)
            ]
            archive += [
                (delivery_date, table, 5, line_number, line)
                for line_number, line in enumerate(second_file, start=2)
            ]
    rng.shuffle(archive)
    return archive


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Row]]:
    """Generate all raw tables, including line archives for a few deliveries."""
    rng = random.Random(seed)
    tables = {table: _generate_rows(table, rng) for table in TABLE_SPECS} | {
        EXTRACT_LINES: _archive(rng)
    }
    headers = ["CNTRY,CID", '\ufeff"cid", "cntry"', "cid,country", " "]
    inbox_lines = tables[EXTRACT_LINES] + [
        (date(2025, 1, 31), LOCATIONS, file_number, 1, header)
        for file_number, header in enumerate(headers)
    ]
    erasure_customer_ids = [7, 7, 12, 15, 18, 99, 2**40, 555, None, None, None]
    requests = [
        (request_id, customer_id, rng.choice(NUMBERS), None)
        for request_id, customer_id in enumerate(erasure_customer_ids)
    ]
    return tables | {
        INBOX_LINES: inbox_lines,
        ERASURE_REQUESTS: [*requests, (50, None, "k99 ", None)],
    }
