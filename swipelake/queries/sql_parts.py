"""DuckDB SQL fragments shared by multiple query definitions."""

from __future__ import annotations

from collections.abc import Sequence

from swipelake.schema import (
    BRONZE_COLUMNS,
    MART_DIMENSIONS,
    NUMBER_COLUMNS,
    TYPED_COLUMNS,
)

COLUMNS = ", ".join(BRONZE_COLUMNS)
DIMENSIONS = ", ".join(MART_DIMENSIONS.values())

MART_COUNTS = (
    "count(*) AS total_transactions, sum(is_fraud)::BIGINT AS fraud_transactions"
)
FRAUD_RATE = "sum(is_fraud) / count(*) AS fraud_rate"
FRAUD_COUNT = "count(*) FILTER (is_fraud = 1)"
TRANSACTION_AND_FRAUD_COUNTS = f"count(*) AS transactions, {FRAUD_COUNT} AS frauds"
FRAUD_AMOUNT = (
    "coalesce(sum(amt) FILTER (is_fraud = 1 AND isfinite(amt)), 0) AS fraud_amount"
)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?"
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?Infinity|NaN",
}


def try_parse(expr: str, data_type: str) -> str:
    """Return SQL that parses the string ``expr`` as a Spark ``data_type``, or null if invalid."""
    if data_type in _TYPE_PATTERNS:
        return f"""CASE WHEN regexp_full_match({expr}, ' *({_TYPE_PATTERNS[data_type]}) *')
            THEN try_cast(trim({expr}) AS {data_type}) END"""
    timestamp_expr = rf"""CASE WHEN trim({expr}) >= '0001'
        AND regexp_full_match({expr}, ' *{_DATE_PATTERN}({_TIME_PATTERN}(Z|[+-]\d\d(:?\d\d)?)?)? *')
        THEN try_cast(regexp_extract({expr}, '{_DATE_PATTERN}({_TIME_PATTERN})?') AS TIMESTAMP) END"""
    return f"({timestamp_expr})::DATE" if data_type == "date" else timestamp_expr


def distance_km(lat: str, long: str, other_lat: str, other_long: str) -> str:
    """Return SQL for the great-circle distance between two points, in kilometres."""
    coordinate_sum = f"{lat} + {long} + {other_lat} + {other_long}"
    return f"""CASE WHEN NOT isfinite({coordinate_sum}) THEN 'NaN'::DOUBLE
        WHEN isfinite({coordinate_sum}) THEN 2 * 6371 * asin(sqrt(least(1, greatest(0,
            sin(radians({other_lat} - {lat}) / 2) ^ 2
            + cos(radians({lat})) * cos(radians({other_lat}))
                * sin(radians({other_long} - {long}) / 2) ^ 2)))) END"""


def with_features(source: str) -> str:
    """Return a subquery that adds the five feature columns to ``source``."""
    return f"""(
        SELECT *,
            hour(transaction_timestamp)::INT AS transaction_hour,
            (2024 - year({try_parse("dob::VARCHAR", "date")}))::INT AS customer_age,
            coalesce(hour(transaction_timestamp) NOT BETWEEN 6 AND 21, false)::INT
                AS is_night_transaction,
            {distance_km("lat", "long", "merch_lat", "merch_long")} AS distance_customer_merchant
        FROM (
            SELECT *, {try_parse("trans_date_trans_time::VARCHAR", "timestamp_ntz")}
                AS transaction_timestamp
            FROM {source}))"""


def with_features_and_bands(source: str) -> str:
    """Extend :func:`with_features` with age and distance bands and the timestamp alias ``ts``."""
    return f"""(
        SELECT *, transaction_timestamp AS ts,
            CASE WHEN customer_age < 25 THEN '18-24' WHEN customer_age < 35 THEN '25-34'
                WHEN customer_age < 50 THEN '35-49' ELSE '50+' END AS age_group,
            CASE WHEN distance_customer_merchant < 10 THEN '<10km'
                WHEN distance_customer_merchant < 50 THEN '10-50km'
                WHEN distance_customer_merchant < 200 THEN '50-200km'
                ELSE '>200km' END AS distance_bucket
        FROM {with_features(source)})"""


def explode_by_mart(source: str, by: Sequence[str] = ()) -> str:
    """Return a subquery that repeats each row of ``source`` once for each of the five marts."""
    passthrough_columns = ", ".join([*by, "amt", "is_fraud"])
    union_sql = " UNION ALL ".join(
        f"SELECT '{mart}' AS mart, {column}::VARCHAR AS dimension_value, {passthrough_columns} FROM banded"
        for mart, column in MART_DIMENSIONS.items()
    )
    return f"(WITH banded AS {with_features_and_bands(source)} {union_sql})"


def stacked_marts(source: str, by: Sequence[str] = ()) -> str:
    """Return a query for the union of the five marts of ``source``, also grouped on ``by``."""
    group_keys = ", ".join([*by, "mart", "dimension_value"])
    return f"""
        SELECT {group_keys}, {MART_COUNTS}, avg(amt) FILTER (mart = 'fraud_by_category') AS avg_amount, {FRAUD_RATE}
        FROM {explode_by_mart(source, by)} GROUP BY {group_keys}"""


def layer_audit(bronze: str) -> str:
    """Return a query for the row counts and totals of the twelve datasets built from ``bronze``."""
    return f"""
        WITH bronze AS {bronze}, marts AS ({stacked_marts("bronze")})
        SELECT unnest(['bronze', 'silver']) AS layer, 'transactions' AS dataset,
            count(*) AS stored_rows, count(*) AS total_transactions,
            coalesce(sum(is_fraud), 0)::BIGINT AS fraud_transactions
        FROM bronze
        UNION ALL
        SELECT unnest(['gold', 'warehouse']), mart, count(total_transactions),
            coalesce(sum(total_transactions), 0)::BIGINT,
            coalesce(sum(fraud_transactions), 0)::BIGINT
        FROM (SELECT unnest({list(MART_DIMENSIONS)}) AS mart) LEFT JOIN marts USING (mart)
        GROUP BY mart"""


def with_failure_reasons(source: str) -> str:
    """Return a subquery that tags each row of ``source`` with the data quality rules it fails."""
    transaction_date = try_parse("trans_date_trans_time::VARCHAR", "date")
    birth_date = try_parse("dob::VARCHAR", "date")
    return f"""(
        SELECT *, concat_ws(',',
            CASE WHEN {transaction_date} IS NULL THEN 'time' END,
            CASE WHEN amt IS NULL OR amt < 0 OR NOT isfinite(amt) THEN 'amount' END,
            CASE WHEN is_fraud IS NULL OR is_fraud NOT IN (0, 1) THEN 'label' END,
            CASE WHEN (abs(lat) <= 90 AND abs(merch_lat) <= 90 AND abs(long) <= 180
                AND abs(merch_long) <= 180) IS NOT TRUE THEN 'coordinates' END,
            CASE WHEN {birth_date} IS NULL OR {birth_date} > {transaction_date} THEN 'dob' END) AS reasons
        FROM {source})"""


def csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into fields. An unclosed quote extends to end of line."""
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: if(
            field LIKE '"%',
            replace(regexp_extract(field, '"(([^"]|"")*)', 1), '""', '"'),
            field))"""


def csv_text(column: str) -> str:
    """Return SQL for the raw string value of ``column`` in a :data:`CSV_RECORDS` row."""
    return f"nullif(fields[list_position(names, '{column}')], '')"


def _csv_value(column: str) -> str:
    data_type = NUMBER_COLUMNS.get(column)
    return try_parse(csv_text(column), data_type) if data_type else csv_text(column)


SILVER = with_features_and_bands("card_transactions")

TIMESTAMPED_CARD_TRANSACTIONS = (
    f"(SELECT * FROM {SILVER} WHERE cc_num IS NOT NULL AND ts IS NOT NULL)"
)

_CONVERSIONS = ", ".join(
    f"{try_parse(name + '::VARCHAR', data_type)} AS {name}"
    for name, data_type in TYPED_COLUMNS.items()
)

STANDARDIZED = f"(SELECT * REPLACE ({_CONVERSIONS}) FROM untyped_transactions)"

TRAINING_ROWS = f"""(
    SELECT trans_id, cc_num, amt, transaction_hour::DOUBLE AS transaction_hour,
        customer_age::DOUBLE AS customer_age, is_night_transaction::DOUBLE AS is_night_transaction,
        distance_customer_merchant, is_fraud::DOUBLE AS label
    FROM {SILVER}
    WHERE is_fraud IN (0, 1) AND isfinite(amt) AND isfinite(distance_customer_merchant)
        AND transaction_hour IS NOT NULL AND customer_age IS NOT NULL)"""

CSV_HEADERS = f"""(
    SELECT split, file_id, line_no AS header_no, line_text AS header,
        {csv_fields("line_text")} AS names
    FROM transaction_csv_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY split, file_id))"""

CSV_RECORDS = rf"""(
    SELECT *, {csv_fields("line_text")} AS fields
    FROM transaction_csv_lines JOIN {CSV_HEADERS} USING (split, file_id)
    WHERE line_no > header_no AND regexp_matches(line_text, '\S'))"""

CSV_TRANSACTIONS = f"""(
    SELECT split, file_id, {", ".join(f"{_csv_value(name)} AS {name}" for name in BRONZE_COLUMNS)}
    FROM {CSV_RECORDS})"""

TRAINING_BRONZE = f"(SELECT {COLUMNS} FROM {CSV_TRANSACTIONS} WHERE split = 'train')"

NEW_MESSAGES = "(SELECT DISTINCT * FROM transaction_feed WHERE change_type = 'new')"

LATEST_MESSAGES = """(
    SELECT * FROM transaction_feed
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY message_id DESC) = 1)"""

CURRENT_TRANSACTIONS = f"""(
    SELECT {COLUMNS}, NULL::BIGINT AS last_message_id
    FROM card_transactions WHERE trans_id NOT IN (SELECT trans_id FROM transaction_feed)
    UNION ALL
    SELECT {COLUMNS}, message_id FROM {LATEST_MESSAGES} WHERE change_type <> 'void')"""

# Amount z-score and anomaly flag. Requires a `history` window over the amounts in `counted`.
AMOUNT_SCORE_COLUMNS = """
    count(counted) OVER history AS earlier_amounts,
    CASE WHEN isfinite(amt) AND min(counted) OVER history < max(counted) OVER history
        THEN (amt - avg(counted) OVER history) / stddev_samp(counted) OVER history
        END AS amount_zscore,
    coalesce(amount_zscore > 3 + 1e-12 AND earlier_amounts >= 5, false)::INT
        AS is_unusual_amount"""
