"""Column names and data types for the lake's tables."""

from __future__ import annotations

from collections.abc import Mapping

# Bronze stores the timestamp and birth date as strings so that malformed values survive ingestion.
BRONZE_COLUMNS = {
    "trans_id": "bigint",
    "trans_date_trans_time": "string",
    "cc_num": "bigint",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "city": "string",
    "state": "string",
    "zip": "string",
    "lat": "double",
    "long": "double",
    "merch_lat": "double",
    "merch_long": "double",
    "unix_time": "bigint",
    "dob": "string",
    "is_fraud": "int",
    "memo": "string",
}

NUMBER_COLUMNS = {
    name: dtype for name, dtype in BRONZE_COLUMNS.items() if dtype != "string"
}

# All columns that have a non-string type after an export is standardised.
TYPED_COLUMNS = {
    **NUMBER_COLUMNS,
    "trans_date_trans_time": "timestamp_ntz",
    "dob": "date",
}

# Columns required to compute the features and marts.
REQUIRED_COLUMNS = (
    "trans_date_trans_time",
    "category",
    "amt",
    "state",
    "lat",
    "long",
    "merch_lat",
    "merch_long",
    "dob",
    "is_fraud",
)

# Each change feed message contains the full transaction record.
FEED_COLUMNS = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "change_type": "string",
    **BRONZE_COLUMNS,
}

# Schema of the CSV export archive, which has one row per line.
CSV_LINE_COLUMNS = {
    "file_id": "bigint",
    "line_no": "bigint",
    "split": "string",
    "line_text": "string",
}

_COUNTS = {"total_transactions": "bigint", "fraud_transactions": "bigint"}
_RATE = {"fraud_rate": "double"}

# Schemas of the five marts. The first column of each is its grouping key.
MART_COLUMNS = {
    "fraud_by_category": {
        "category": "string",
        **_COUNTS,
        "avg_amount": "double",
        **_RATE,
    },
    "fraud_by_state": {"state": "string", **_COUNTS, **_RATE},
    "fraud_by_hour": {"transaction_hour": "int", **_COUNTS, **_RATE},
    "fraud_by_age_group": {"age_group": "string", **_COUNTS, **_RATE},
    "fraud_by_distance": {"distance_bucket": "string", **_COUNTS, **_RATE},
}

MART_DIMENSIONS = {mart: next(iter(columns)) for mart, columns in MART_COLUMNS.items()}

# Shorthand for the two longest silver column names.
TIME = "transaction_timestamp"
DISTANCE = "distance_customer_merchant"


def quote_identifier(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote a string literal for SQL clauses that do not support parameter binding."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in columns.items()
    )
