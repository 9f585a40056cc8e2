"""Small synthetic test tables with a high density of edge cases.

The data is skewed towards one card, one merchant, one timestamp and one transaction id in the
feed. Timestamps fall on a five-minute grid across a daylight-saving transition, with occasional
microsecond jitter, so every time boundary is both hit exactly and narrowly missed. Many strings
are deliberately malformed.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from swipelake.queries.dataset import TABLES, table_path
from swipelake.schema import (
    BRONZE_COLUMNS,
    CSV_LINE_COLUMNS,
    FEED_COLUMNS,
    NUMBER_COLUMNS,
)
from tests.builders import make_arrow_table

_DST_TRANSITION = datetime(2024, 3, 10, 2, 30)
_DAY_OFFSETS = (-60, -31, -30, -14, -7, -2, -1, 0, 0, 0, 1, 2, 4, 14, 28, 30, 60)
_CARD_NUMBERS = (
    9900000000000001,
    9900000000000002,
    9007199254740993,
    9007199254740992,
    -5,
    7,
    *range(30),
)
_LOCATIONS = (
    ("Larkfield", "MA", "01234"),
    ("Larkfield", "NY", "10001"),
    ("Oxbow", "MA", "01234"),
)

_EDGE_CASE_VALUES = {
    "trans_date_trans_time": (
        *(
            "",
            "n/a",
            "2024-02-30 10:00:00",
            "2024-03-10 24:00:00",
            "2024-03-10 10:00:60",
        ),
        *("2024-03-10", " 2024-03-10T02:30 ", "2024-03-10T02:30Z", "03/10/2024 02:30"),
        *(
            "2024-03-10 02:30:00.5-05:00",
            "2024-03-10 02:30:00 EST",
            "2024-03-10 02:30:00\n",
        ),
    ),
    "merchant": (
        "",
        "Café",
        "Café",
        'Joe "Big", Jr',
        "a\\",
        " Shop 1",
        "商店",
        "￮",
        "😀",
    ),
    "category": ("", "GROCERY", "grocery ", "Épicerie"),
    "amt": (math.nan, math.inf, -math.inf, 0.0, -0.0, -12.5, 2.5e9),
    "state": ("", "ma"),
    "lat": (91.0, 90.0, math.nan),
    "merch_lat": (math.nan, math.inf, -999.0, -90.0, 90.0, -0.1),
    "merch_long": (180.0, -180.0, 180.5, -math.inf),
    "dob": (
        *("", "unknown", "1990-13-01", "2030-01-01"),
        *("2000-02-29", "2006-03-10 08:00", "2024-03-10"),
    ),
    "is_fraud": (2, -1),
    "memo": ('say "hi"', "a\\b,", '""', "x" * 5000 + '"' * 5000),
}
_EDGE_CASE_STRINGS = (
    *(
        "n/a",
        "$5",
        "12,31",
        " 12 ",
        "+7",
        "1.0",
        "9.9E+15",
        "1e3",
        "−4",
        "١٢",
        "",
        " ",
        "1f",
    ),
    *(
        "0x1",
        "NaN",
        "-Infinity",
        "inf",
        ".5",
        "5.",
        "2147483648",
        "9223372036854775808",
        "1" * 39,
    ),
)


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.15:
        return _DST_TRANSITION
    offset = timedelta(
        days=rng.choice(_DAY_OFFSETS), hours=rng.choice((0, 0, 0, 10, 19))
    )
    return (
        _DST_TRANSITION
        + offset
        + timedelta(minutes=5 * rng.randrange(13))
        + _random_jitter(rng)
    )


def _random_jitter(rng: random.Random) -> timedelta:
    return timedelta(microseconds=rng.choice((0, 0, 0, 0, 0, 0, 1, -1)))


def _generate_transaction(rng: random.Random, trans_id: int, ts: datetime) -> dict:
    card = _CARD_NUMBERS[0] if rng.random() < 0.35 else rng.choice(_CARD_NUMBERS)
    category = rng.choice(("grocery", "grocery", "grocery", "fuel", "fuel", "travel"))
    lat_offset = rng.randrange(-6, 6)
    lon_offset = rng.randrange(-3, 9)
    is_risky = (
        (category == "travel" and ts.hour > 5)
        or lat_offset == lon_offset
        or ts.day == 14
    )
    amount = rng.choice((5.0, 19.99, round(rng.lognormvariate(3, 1.5), 2)))
    row = {
        "trans_id": trans_id,
        "trans_date_trans_time": str(ts),
        "cc_num": card,
        "merchant": "Big Shop" if rng.random() < 0.35 else f"Shop {rng.randrange(25)}",
        "category": category,
        "amt": 0.1 if card == 7 else amount,
        **dict(zip(("city", "state", "zip"), rng.choices(_LOCATIONS, (8, 1, 1))[0])),
        "lat": 42.0,
        "long": -72.0,
        "merch_lat": 42.0 + lat_offset / 4,
        "merch_long": -72.0 + lon_offset / 4,
        "unix_time": rng.choice((0, 1710037800, 1710037800000)),
        "dob": rng.choice(("1960-01-01", "1989-03-10", "1999-03-11", "2004-12-31")),
        "is_fraud": int(rng.random() < (0.6 if is_risky else 0.05)),
        "memo": None,
    }
    for name in list(row)[1:]:
        if rng.random() < 0.05:
            row[name] = rng.choice((None, None, *_EDGE_CASE_VALUES.get(name, ())))
    return row


def _transactions(rng: random.Random, count: int) -> list[dict]:
    ids = rng.sample(range(-1000, 100_000), count)
    rows = [
        _generate_transaction(rng, trans_id, _random_timestamp(rng)) for trans_id in ids
    ]
    for index in rng.sample(range(count), count // 8):
        original = rows[0] if rng.random() < 0.5 else rng.choice(rows)
        rows[index] = {**original, "trans_id": ids[index], "memo": "again"}
    return rows


def _stringify_row(rng: random.Random, row: Mapping, error_rate: float) -> dict:
    fields = {
        name: None if value is None else str(value) for name, value in row.items()
    }
    for name in NUMBER_COLUMNS:
        if rng.random() < error_rate:
            fields[name] = rng.choice(_EDGE_CASE_STRINGS)
    return fields


def _format_csv_line(fields: Sequence[str | None], quote_all: bool) -> str:
    def format_field(field: str | None) -> str:
        text = (field or "").replace("\n", "")
        needs_quotes = quote_all or "," in text or text.startswith('"')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, fields))


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    default_columns = list(BRONZE_COLUMNS)
    file_specs = [
        ("train", default_columns, 40, 0.05),
        ("train", ["", *reversed(default_columns)], 20, 0.0),
        ("train", "amt AMT split a.b`c amt is_fraud flag dob big".split(), 20, 0.0),
        ("train", default_columns, 0, 0.0),
        ("train", [""], 3, 0.0),
        ("test", [*default_columns[:6], "terminal", *default_columns[8:]], 30, 0.05),
        ("", default_columns, 5, 0.05),
        ("Odd split/1+1=2% [*]", default_columns, 5, 0.05),
    ]
    rows = []
    for file_id, (split, columns, count, error_rate) in enumerate(file_specs, -2):
        quote_all = file_id % 2 == 1
        lines = [_format_csv_line(columns, quote_all)]
        for trans_id in range(count):
            fields = _stringify_row(
                rng,
                _generate_transaction(rng, trans_id, _random_timestamp(rng)),
                error_rate,
            )
            fields |= {
                "": str(trans_id),
                "flag": rng.choice((" True", "FALSE")),
                "big": "9" * 30,
            }
            fields |= {
                "a.b`c": "2024-02-29",
                "AMT": rng.choice(("2024-01-01", "2024-01-01T10:00Z")),
            }
            lines.append(
                _format_csv_line([fields.get(name) for name in columns], quote_all)
            )
        if error_rate:
            malformed = "," * (len(columns) - 1) + '"never closed'
            lines += [
                "",
                "  ",
                lines[0],
                "1,2024-03-10",
                lines[1] + ",",
                lines[1],
                ",",
                malformed,
            ]
        rows += [
            {
                "file_id": file_id,
                "line_no": 3 * index,
                "split": split,
                "line_text": line,
            }
            for index, line in enumerate(lines, 1)
        ]
    return rows


def _feed(rng: random.Random, transactions: Sequence[Mapping]) -> list[dict]:
    trans_ids = [
        *(row["trans_id"] for row in transactions[:40]),
        *range(200_000, 200_080),
    ]
    change_types = ("new",) * 7 + (
        "correction",
        "correction",
        "correction",
        "void",
        "VOID",
        "",
    )
    messages = []
    for message_id in rng.sample(range(-50, 5000), 450):
        trans_id = 200_000 if rng.random() < 0.3 else rng.choice(trans_ids)
        ts = _random_timestamp(rng)
        delay = timedelta(
            hours=rng.choice((0, 0, 0, 0, 1, 24, -24, 300))
        ) + _random_jitter(rng)
        envelope = {"received_at": ts + delay, "change_type": rng.choice(change_types)}
        messages.append(
            {
                "message_id": message_id,
                **envelope,
                **_generate_transaction(rng, trans_id, ts),
            }
        )
    return messages + rng.choices(messages, k=40) + messages[:1] * 20


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate shuffled rows for all five tables."""
    rng = random.Random(seed)
    transactions = _transactions(rng, 900)
    tables = {
        "card_transactions": transactions,
        "holdout_transactions": _transactions(rng, 400),
        "untyped_transactions": [
            {**_stringify_row(rng, row, 0.04), "trans_id": row["trans_id"]}
            for row in _transactions(rng, 400)
        ],
        "transaction_csv_lines": _generate_csv_lines(rng),
        "transaction_feed": _feed(rng, transactions),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def blanked(tables: Mapping[str, Sequence[Mapping]]) -> dict[str, list[dict]]:
    """Null out all columns except ``trans_id``, the CSV line columns and the message envelope."""
    keep_cols = {
        "trans_id",
        *CSV_LINE_COLUMNS,
        *FEED_COLUMNS.keys() - BRONZE_COLUMNS.keys(),
    }
    return {
        name: [
            {column: row[column] for column in row.keys() & keep_cols} for row in rows
        ]
        for name, rows in tables.items()
    }


def write(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write the tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), columns),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
