"""Generators for edge-case export folders. All names, addresses and data errors are synthetic."""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from spokehouse.schemas import (
    BOOKING_CSV_LINES,
    BOOKINGS,
    DATE,
    BOOLEAN,
    ID,
    INT,
    MONEY,
    RETAIL_TABLES,
    TEXT,
    Field,
)
from tests.builders import make_arrow_table, jan

ROW_COUNTS = {"customer": 120, "product": 60, "orders": 700, "order_items": 2_500}
EXTREME_IDS = [0, -7, 2**31, 2**63 - 1, -(2**63)]

COMMON_VALUES_BY_COLUMN = {
    "first_name": ["Ada", " ada", "ADA ", "Émile", "émile", "Ёж"],
    "last_name": ["Quill", "quill", "Ørn"],
    "gender": ["F", "M", "U", "😀"],
    "dob": ["1982-12-31", "1983-01-01", "1980-02-29", "1900-01-01", *[None] * 4],
    "job_title": ["Senior Smith", "Seniority", "senior", "Lead Cook", "Team Lead"],
    "job_industry_category": ["IT", "IT", "Health", "Financial Services", "it"],
    "wealth_segment": ["Mass Customer", "Wealthy", "～", "😀"],
    "deceased_indicator": ["N", "N", "N", "Y", "n"],
    "address": [
        "1 Elm",
        "1 ELM",
        '2 "Oak", rear',
        "3\nFlat\\2",
        "4\r\nFir",
        "5\rYew",
        '"',
        "\\",
    ],
    "postcode": ["0100", "100", "A1", "9" * 18, "9" * 19, "100\n", "١٢٣", "+1"],
    "state": ["North", "north", "South"],
    "country": ["Here", "There"],
    "property_valuation": ["1", "2.5", "-2.5", "7", "12"],
    "brand": ["Giant Bicycles", "Trek Bicycles", "trek bicycles", "A", "B", "～", "😀"],
    "product_line": ["Road", "Road", "City", "road"],
    "order_date": [
        date(2016, 12, 25) + timedelta(days=n * n // 21) for n in range(126)
    ],
    "order_status": ["Approved"] * 6 + ["Cancelled", "approved", "Approved "],
    "booking_id": [f"B{number}" for number in range(900)],
    "meal_plan": ["Breakfast", "Full board, drinks", " padded "],
    "room_type": ["Twin", "twin", "Suite"],
    "lead_time": [0, 1, 6, 7, 8, 29, 30, 31, 89, 90, 91, 400],
    "arrival_year": [1, 2016, 2017, 2017, 2018, 2018, 2019, 9999, 10_000],
    "arrival_month": list(range(14)),
    "arrival_day": [1, 1, 15, 28, 29, 30, 31, 31, 32],
    "market_segment": [
        "Online",
        "online",
        "Offline",
        "Corporate",
        "Groups",
        "Courtesy",
        "other",
    ],
    "repeated_guest": [0, 1],
    "status": ["Not_Canceled", "Not_Canceled", "Canceled", "canceled"],
}
COMMON_VALUES_BY_TYPE = {
    TEXT: ["a", "b"],
    BOOLEAN: [True, True, False],
    INT: [0, 1, 1, 2, 3, 40],
    MONEY: ["0.005", "1.0005", "19.99", "1500", "1500.0001", "4899"],
}
EDGE_VALUES_BY_TYPE = {
    ID: [None, 404_404],
    TEXT: [None, "", " ", "\t", "null", "#"],
    BOOLEAN: [None],
    DATE: [None, "0001-01-01", "1582-10-10", "9999-12-31"],
    INT: [None, None, -1, -40, 2**31 - 1, -(2**31)],
    MONEY: [None, None, "0", "-3.3335", "9999999.9995", "99999999999999.9999"],
}
RAW_VALUES_BY_TYPE = {
    TEXT: ["x" * 255, "x" * 256, "é" * 20, "😀" * 20, "y" * 5_000, "Female"],
    BOOLEAN: ["YES", "n", "1", "0", "tRuE", "on", "true\n", "\tf", "2"],
    DATE: [
        "2019-01-05",
        "2019-1-5",
        "2019-02-29",
        "0000-01-01",
        "2019-01-05\n",
        "12019-01-05",
    ],
    INT: ["3.0", "+4", "-0.00", "007", "3.5", "3.", "2147483648", "1e3", "٣", "two"],
    MONEY: [
        "1.00005",
        "-1.00005",
        "+2",
        ".5",
        "5.",
        "1,5",
        "1e3",
        "99999999999999.99995",
        "NaN",
    ],
}


def write_empty_export(folder: Path) -> str:
    for table in RETAIL_TABLES:
        _write_parquet(folder, table.export_name, table.schema, [])
        _write_parquet(folder, table.feed_name, table.feed_schema, [])
    for table in (BOOKINGS, BOOKING_CSV_LINES):
        _write_parquet(folder, table.name, table.schema, [])
    return str(folder)


def write_edge_case_export(folder: Path, seed: int = 1) -> str:
    """Write an export with nulls, ties, duplicates, extreme values, malformed text and key skew.

    Each hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    ids_by_table = {
        name: [*range(1, size), *EXTREME_IDS] for name, size in ROW_COUNTS.items()
    }

    def random_id(table_name: str, range_factor: float = 1.1) -> int | None:
        if rng.random() < 0.05:
            return rng.choice(EDGE_VALUES_BY_TYPE[ID] + EXTREME_IDS)
        return (
            1
            if rng.random() < 0.35
            else rng.randrange(int(ROW_COUNTS[table_name] * range_factor))
        )

    def random_value(field: Field):
        if field.parent:
            return random_id(field.parent)
        if rng.random() < 0.06:
            return rng.choice(EDGE_VALUES_BY_TYPE[field.type])
        return rng.choice(
            COMMON_VALUES_BY_COLUMN.get(field.name) or COMMON_VALUES_BY_TYPE[field.type]
        )

    def to_raw_text(field: Field, value) -> str | None:
        if rng.random() < (0.01 if field.type == TEXT else 0.1):
            return rng.choice(RAW_VALUES_BY_TYPE[field.type])
        return (
            None if value is None else rng.choice(["{}", "{}", "  {} "]).format(value)
        )

    for table in RETAIL_TABLES:

        def make_record(key: int | None) -> dict:
            return {table.key: key} | {
                field.name: random_value(field) for field in table.fields[1:]
            }

        export_records = [make_record(key) for key in ids_by_table[table.name]]
        _write_parquet(folder, table.export_name, table.schema, export_records)
        feed_lines = rng.sample(export_records, 30) + [
            make_record(random_id(table.name, 1.3)) for _ in export_records
        ]
        feed_lines = [
            record
            | {
                field.name: to_raw_text(field, record[field.name])
                for field in table.raw_fields
            }
            | {"line_id": line_id, "file_date": jan(rng.choice([1, 2, 4, 5, 8, 9, 13]))}
            for line_id, record in enumerate(feed_lines)
        ]
        _write_parquet(folder, table.feed_name, table.feed_schema, feed_lines)

    bookings = [
        {field.name: random_value(field) for field in BOOKINGS.fields}
        for _ in range(600)
    ]
    bookings += bookings[:40] + [bookings[0]] * 300
    _write_parquet(folder, BOOKINGS.name, BOOKINGS.schema, bookings)
    _write_parquet(
        folder,
        BOOKING_CSV_LINES.name,
        BOOKING_CSV_LINES.schema,
        _generate_csv_lines(rng, bookings),
    )
    return str(folder)


def _generate_csv_lines(rng: random.Random, bookings: list[dict]) -> list[dict]:
    def to_csv_line(booking: dict) -> str:
        fields = list(booking.values())
        if rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(
                ["two", "2.5", "9" * 11, "89,50"]
            )
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            rng.choice([fields] * 8 + [fields[:12], fields + ["x"]])
        )
        return buffer.getvalue().rstrip("\r\n")

    header = ",".join(BOOKINGS.columns)
    csv_lines = [to_csv_line(booking) for booking in bookings] + [
        "",
        "   ",
        header,
        ",,,",
    ]
    rng.shuffle(csv_lines)
    # Cover special characters in a file name, an empty header, and a missing first line.
    files = {
        "a.csv": enumerate([header, *csv_lines[:300]], 1),
        "_b/ä:*=%.csv.gz": enumerate([header.title(), *csv_lines[300:500]], 1),
        "": enumerate(["", *csv_lines[500:700]], 1),
        "d.csv": enumerate(csv_lines[700:], 2),
    }
    lines = [
        (name, *line)
        for name, numbered_lines in files.items()
        for line in numbered_lines
    ]
    return [
        dict(zip(BOOKING_CSV_LINES.columns, (n, *line))) for n, line in enumerate(lines)
    ]


def _write_parquet(folder: Path, name: str, schema, records: list[dict]) -> None:
    pq.write_table(make_arrow_table(schema, records), folder / f"{name}.parquet")
