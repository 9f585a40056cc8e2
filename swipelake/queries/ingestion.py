"""Queries for ingesting CSV exports into the bronze layer."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelake.operators.csv_checks import infer_schemas
from swipelake.operators.profiling import profile_splits
from swipelake.plans import cleaning, layers
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import table, table_path, create_temp_lake
from swipelake.schema import BRONZE_COLUMNS, NUMBER_COLUMNS
from swipelake.settings import Settings
from swipelake.sources.csv_archive import restore_files
from swipelake.sources.csv_files import read_transactions
from swipelake.sources.files import LakePath
from swipelake.sources.parquet import read_layer, replace_layer


def create_lake_with_csv_files(
    spark: SparkSession, data_dir: str, *splits: str
) -> Settings:
    """Create a temporary lake and restore the archived CSV files for ``splits`` as its inputs."""
    settings = create_temp_lake(spark, data_dir)
    landing_dir = settings.folder("csv_landing")
    inputs = {split: f"{landing_dir}/split={split}" for split in splits}
    for split_dir in inputs.values():
        LakePath(spark, split_dir).make_folder()
    lines_df = table(spark, data_dir, "transaction_csv_lines")
    restore_files(lines_df.filter(col("split").isin(*splits)), landing_dir)
    return replace(settings, inputs=inputs)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV files as typed records, mapping columns by header, without writing bronze."""
    landing_dir = create_temp_lake(spark, data_dir).folder("csv_landing")
    restore_files(table(spark, data_dir, "transaction_csv_lines"), landing_dir)
    return read_transactions(spark, landing_dir).select(*BRONZE_COLUMNS)


CSV_SCAN_SQL = f"SELECT {sql.COLUMNS} FROM {sql.CSV_TRANSACTIONS}"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a layer using the schema stored in its Parquet files."""
    return read_layer(spark, table_path(data_dir, "card_transactions"))


PARQUET_SCAN_SQL = "SELECT * FROM card_transactions"


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a layer with the training export and return the stored rows."""
    return replace_layer(
        table(spark, data_dir), create_temp_lake(spark, data_dir).folder("bronze")
    )


PARQUET_SINK_SQL = f"SELECT {sql.COLUMNS} FROM card_transactions"


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the training files into bronze and return one row per CSV record."""
    settings = create_lake_with_csv_files(spark, data_dir, "train")
    return layers.build_bronze(spark, settings).select(*BRONZE_COLUMNS)


BRONZE_INGEST_SQL = f"SELECT * FROM {sql.TRAINING_BRONZE}"


def ingest_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the training and test files into one bronze table, tagging each row with its split."""
    settings = create_lake_with_csv_files(spark, data_dir, "train", "test")
    return layers.build_bronze_splits(spark, settings).select("split", *BRONZE_COLUMNS)


INGEST_SPLITS_SQL = f"""
    SELECT split, {sql.COLUMNS} FROM {sql.CSV_TRANSACTIONS} WHERE split IN ('train', 'test')"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column names and types to detect schema drift between exports."""
    return infer_schemas(table(spark, data_dir, "transaction_csv_lines"))


_INFERRED_TYPE = rf"""CASE count(text)
    WHEN 0 THEN 'string'
    WHEN count({sql.try_parse("text", "int")}) THEN 'int'
    WHEN count({sql.try_parse("text", "bigint")}) THEN 'bigint'
    WHEN count_if(regexp_full_match(text, ' *[+-]?0*\d{{1,38}} *')) THEN 'decimal'
    WHEN count({sql.try_parse("text", "double")}) THEN 'double'
    WHEN count({sql.try_parse("text", "date")}) FILTER (length(trim(text)) = 10) THEN 'date'
    WHEN count({sql.try_parse("text", "timestamp_ntz")}) THEN 'timestamp'
    WHEN count_if(lower(trim(text)) IN ('true', 'false')) THEN 'boolean'
    ELSE 'string' END"""

_HEADER_FIELDS = f"""(
    SELECT split, file_id, place, if(name = '', '_c' || (place - 1), name) AS column_name
    FROM (
        SELECT split, file_id, unnest(names) AS name, generate_subscripts(names, 1) AS place
        FROM {sql.CSV_HEADERS}))"""

CSV_SCHEMA_INFERENCE_SQL = f"""
    SELECT split, file_id, (place - 1)::INT AS field_position, column_name,
        {_INFERRED_TYPE} AS inferred_type, count(text) AS filled_values
    FROM (
        SELECT split, file_id, column_name, place, nullif(fields[place], '') AS text
        FROM {_HEADER_FIELDS} LEFT JOIN {sql.CSV_RECORDS} USING (split, file_id))
    GROUP BY split, file_id, place, column_name"""


def inferred_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both splits into bronze with schema inference and profile the columns per split."""
    settings = replace(
        create_lake_with_csv_files(spark, data_dir, "train", "test"), infer_types=True
    )
    return profile_splits(layers.build_bronze_splits(spark, settings))


INFERRED_BRONZE_LOAD_SQL = f"""
    WITH first_mentions AS (
        SELECT split, file_id, column_name AS name, min(place) AS place FROM {_HEADER_FIELDS}
        WHERE split IN ('train', 'test') GROUP BY ALL),
    places AS (
        SELECT split, file_id, place,
            if(lower(name) <> 'split' AND place = min(place) OVER alike,
                name, name || '_' || (row_number() OVER own - 1)) AS column_name
        FROM first_mentions
        WINDOW own AS (PARTITION BY split, file_id ORDER BY place),
            alike AS (PARTITION BY split, file_id, lower(name))),
    cells AS (
        SELECT split, column_name, nullif(fields[place], '') AS text
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT column_name) FROM places)) AS column_name
            FROM {sql.CSV_RECORDS} WHERE split IN ('train', 'test') AND line_text <> header)
        LEFT JOIN places USING (split, file_id, column_name)),
    types AS (SELECT column_name, {_INFERRED_TYPE} AS stored_type FROM cells GROUP BY column_name),
    converted AS (
        SELECT *,
            CASE WHEN stored_type IN ('int', 'bigint', 'decimal', 'double')
                THEN {sql.try_parse("text", "double")} END AS number,
            CASE WHEN stored_type = 'string' THEN text
                WHEN stored_type = 'boolean' THEN lower(trim(text))
                WHEN stored_type = 'double' THEN if(number = 0, '0', number::VARCHAR)
                WHEN number IS NOT NULL THEN try_cast(trim(text) AS HUGEINT)::VARCHAR
                ELSE ({sql.try_parse("text", "timestamp_ntz")})::VARCHAR END AS value
        FROM cells JOIN types USING (column_name))
    SELECT split, column_name, stored_type, count(*) AS row_count, count(value) AS filled_values,
        count(DISTINCT value) AS distinct_values,
        min(number) FILTER (isfinite(number)) AS min_value,
        max(number) FILTER (isfinite(number)) AS max_value
    FROM converted GROUP BY split, column_name, stored_type"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines and return them with file, line number and reason."""
    settings = create_temp_lake(spark, data_dir, csv_archive="transaction_csv_lines")
    return cleaning.quarantine_csv(spark, settings)


_HAS_INVALID_NUMBER = " OR ".join(
    f"({sql.csv_text(name)} IS NOT NULL AND {sql.try_parse(sql.csv_text(name), data_type)} IS NULL)"
    for name, data_type in NUMBER_COLUMNS.items()
)

CSV_QUARANTINE_SQL = f"""
    SELECT split, file_id, line_no,
        CASE WHEN line_text = header THEN 'repeated_header'
            WHEN NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|))*')
                THEN 'bad_quoting'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number' END AS reason,
        line_text
    FROM {sql.CSV_RECORDS} WHERE reason IS NOT NULL"""
