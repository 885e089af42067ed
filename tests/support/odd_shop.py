"""Small versions of the shop tables with many nulls, duplicates and boundary values.

All data, including the malformed CSV lines, is synthetic.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support.rows import (
    BRONZE_SCHEMA,
    CORE_SCHEMA,
    CSV_HEADER,
    LABELLED_SCHEMA,
    create_arrow_table,
    make_csv_line,
    make_transaction,
)

UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "N/A",
    f"txn-00001-{UUID}",
    f" TXN-00001-{UUID}",
    "É1",
    "é1",
    "😀",
    "ｚ",
]
REVIEWS = [
    *(None, "", "  ", "\t", "null", "#1", "\\", '"', '""', " padded "),
    *(
        "Great!",
        "great",
        "NOT great",
        "not, really, awful",
        "not at all awful",
        "never not good",
    ),
    *(
        "awful but good",
        "isn't good",
        "isn’t good",
        "'good'",
        "good4you",
        "goodé",
        "awful 😀",
    ),
    *(
        'She said "awful", twice\\',
        "line one\nawful line two\r\n",
        "so " * 4_000 + "awful",
    ),
]
FIELD_CHOICES = {
    "key": [
        *EDGE_CASE_IDS,
        f"TXN-00001-{UUID}\n",
        *(f"TXN-{n:05d}-{UUID}" for n in range(60)),
    ],
    "customer": [
        None,
        "",
        "CUST-00000000",
        "CUST-00000000",
        "CUST-0001",
        "CUST-١٢٣٤",
        "cust-2",
    ],
    "category": [
        None,
        "",
        "Toys",
        "Toys",
        "toys ",
        "Kitchen",
        "Kitchn",
        "Café",
        "Café",
    ],
    "amount": [
        None,
        "0.00",
        "-5.00",
        "0.01",
        "10.00",
        "10.00",
        "19.99",
        "19.99",
        "99999999.99",
    ],
    "day": [
        *(None, "1500-01-01", "1970-01-01", "2024-12-28", "2024-12-31", "2025-01-01"),
        *("2025-06-30", "2025-07-01", "2025-12-31", "2026-01-01", "9999-12-31"),
    ],
    "payment": [None, "", "Debit", "Debit", "DEBIT", "Credit", "Cash"],
    "review": REVIEWS,
    "stars": [None, -1, 0, 1, 2, 3, 4, 5, 5, 5, 2**31 - 1],
    "label": [
        None,
        "positive",
        "negative",
        "negative",
        "neutral",
        "mixed",
        "Negative ",
        "meh",
    ],
    "loaded": [
        *(
            "2024-02-29 23:00",
            "2024-12-31 23:59:59.999999",
            "2025-01-01",
            "2025-01-01 23:00",
        ),
        *(
            "2025-06-30 23:00",
            "2025-07-01",
            "2025-07-29",
            "2025-11-30 23:00",
            "2025-12-01",
        ),
    ],
}
SENTIMENT_WORDS = [
    *((word, "positive") for word in ("good", "great")),
    *((word, "negative") for word in ("awful", "broken")),
    *((word, "negator") for word in ("not", "never", "isn't")),
    ("so", "filler"),
]

VALID_CSV_LINES = [
    *(
        make_csv_line(),
        make_csv_line(),
        "",
        "   ",
        ",,,,,,,",
        '"","","","","","","",""',
    ),
    *(
        make_csv_line(amount=amount)
        for amount in ("0.004", "0.005", "-0.005", "7", "99999999.994")
    ),
    *(
        make_csv_line(review=text, stars="5")
        for text in ('"awful, \\"really\\""', " ", " a b ", "é😀")
    ),
    *(
        make_csv_line(key=""),
        make_csv_line(key=" "),
        make_csv_line(key="#7"),
        make_csv_line(day="2026-01-01"),
    ),
]
MALFORMED_CSV_LINES = [
    *(
        "T1,C1",
        make_csv_line() + ",ninth",
        CSV_HEADER,
        make_csv_line(review='"never closed'),
    ),
    *(
        make_csv_line(amount=amount)
        for amount in ("ten", "99999999.995", " ", '"12,50"', '"1,,2,"')
    ),
    *(
        make_csv_line(day=day)
        for day in ("2025-02-30", "01/03/2025", "2025-3-1", "+12025-01-05")
    ),
    *(make_csv_line(stars=stars) for stars in ("4.5", "five", "3000000000")),
    make_csv_line(amount="ten", stars="five"),
]
CSV_FILES = {
    ("first", "a.csv"): [CSV_HEADER, *VALID_CSV_LINES],
    ("first", "_b 100%+=é.csv"): [CSV_HEADER.upper(), *VALID_CSV_LINES[:3]],
    ("first", "header only.csv"): [CSV_HEADER],
    ("second, late", "a.csv"): [CSV_HEADER, *VALID_CSV_LINES],
    ("second, late", "blank header.csv"): ["", make_csv_line("T2")],
    ("third", "a.csv"): [
        CSV_HEADER,
        make_csv_line("T3"),
        *MALFORMED_CSV_LINES,
        make_csv_line("T4"),
    ],
    ("tabs", "a.csv"): [CSV_HEADER, "\t", make_csv_line("T6")],
    ("open quote", "a.csv"): [
        CSV_HEADER,
        make_csv_line("T7", amount="7.77", stars='"'),
    ],
    ("comma", "a.csv"): [CSV_HEADER, make_csv_line("T8", amount='"12,50"')],
    ("third", "fine.csv"): [CSV_HEADER, make_csv_line("T5")],
}


def generate_edge_case_transactions(num_rows: int = 400, seed: int = 0) -> list[dict]:
    """Generate random transactions. Most duplicate an earlier row, exactly or with one field changed."""
    rng = random.Random(seed)
    rows: list[dict] = []
    while len(rows) < num_rows:
        new_row = {name: rng.choice(choices) for name, choices in FIELD_CHOICES.items()}
        if rows and rng.random() < 0.6:
            changed_field = rng.choice(
                [None, "key", "key", "loaded", "loaded", *FIELD_CHOICES]
            )
            new_row = rng.choice(rows) | (
                {changed_field: new_row[changed_field]} if changed_field else {}
            )
        rows.append(new_row)
    replayed_rows = [
        row | {"loaded": "2025-07-02"} for row in rows if row["loaded"] == "2025-07-01"
    ]
    return [make_transaction(**row) for row in (*rows, *replayed_rows)]


def write_test_dataset(output_dir: Path, is_empty: bool = False) -> Path:
    """Write every input table for the queries as Parquet. Requires an active Spark session."""
    lines = [
        (*file_key, *line)
        for file_key, file_lines in CSV_FILES.items()
        for line in enumerate(file_lines, start=1)
    ]
    tables = {
        "bronze_transactions": (generate_edge_case_transactions(), BRONZE_SCHEMA),
        "labelled_transactions": (
            generate_edge_case_transactions(seed=1),
            LABELLED_SCHEMA,
        ),
        "core_transactions": (generate_edge_case_transactions(seed=2), CORE_SCHEMA),
        "sentiment_words": (SENTIMENT_WORDS, "word string, kind string"),
        "landing_lines": (
            lines[::-1],
            "folder string, file_name string, line_no long, line_text string",
        ),
        "lineitem": (
            _generate_line_items(),
            "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, "
            "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
        ),
        "orders": ([(1, 1), (2, None), (3, 9)], "o_orderkey long, o_custkey long"),
        "part": ([(1,), (1,), (5,)], "p_partkey long"),
        "supplier": ([(1,), (None,)], "s_suppkey long"),
        "customer": ([(1,), (2,)], "c_custkey long"),
    }
    for name, (rows, schema) in tables.items():
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        pq.write_table(
            create_arrow_table([] if is_empty else rows, schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def _generate_line_items() -> list[tuple]:
    rng = random.Random(0)
    column_choices = (
        [1, 2, 7],
        [None, 1, 2],
        [None, 1, 1, 2],
        [1, 2],
        [None, float("nan"), 0.0, -1.0, 2.0, 2.0, float("inf")],
        [None, "R", "r"],
        [None, "O", "F"],
        [None, datetime(2001, 8, 1, 23, 59), datetime(2001, 8, 2)],
    )
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(150)]
    return rows + rows[:50]
