"""Tests for reading CSV exports. The files are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import gzip
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from swipelake.plans import cleaning, layers
from swipelake.schema import BRONZE_COLUMNS, CSV_LINE_COLUMNS
from swipelake.sources.csv_archive import restore_files
from swipelake.sources.csv_files import (
    map_header_to_bronze,
    read_inferred,
    read_transactions,
)
from swipelake.sources.csv_headers import group_files_by_header
from swipelake.sources.parquet import read_layer, replace_layer
from tests.builders import session_options, make_df, values, write_csv


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read_files(*contents: str):
        for index, content in enumerate(contents):
            (tmp_path / f"export [{index}] 100%.csv").write_bytes(content.encode())
        return read_transactions(spark, str(tmp_path))

    return write_and_read_files


def make_csv_lines_df(spark, *lines):
    numbered_lines = [
        (1, line_no, "train", line) for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, reversed(numbered_lines), **CSV_LINE_COLUMNS)


def test_maps_columns_by_per_file_header(read):
    df = read(
        "trans_id,amt,zip\n1,2.5,01234\n",
        "terminal,amt,trans_id\nT9,7,2\n",
        "amt,trans_id\n",
    )
    assert df.dtypes == [*BRONZE_COLUMNS.items(), ("terminal", "string")]
    assert values(df, "amt", "zip", "terminal") == [
        (2.5, "01234", None),
        (7.0, None, "T9"),
    ]


def test_supports_different_header_in_every_file(read):
    df = read(*(f"till_{n},trans_id\nT,{n}\n" for n in range(40)))
    assert values(df, "trans_id") == list(range(40))
    assert values(df.filter("till_7 = 'T'"), "trans_id") == [7]


def test_parses_quoted_commas_and_literal_backslashes(read):
    df = read(
        'trans_id,merchant,amt\n1,"A, ""B""",1\n2,"a\\",2\n3, padded ,3\n4,"",4\n5,5" nail,5'
    )
    assert values(df, "merchant") == ['A, "B"', "a\\", " padded ", None, '5" nail']
    assert values(df, "amt") == [1, 2, 3, 4, 5]


def test_preserves_every_non_blank_line(read):
    df = read('trans_id,amt\n1\n\n2,3,surplus\n  \ntrans_id,amt\n3,"broken\n4,4\n')
    assert values(df, "trans_id", "amt") == [
        (None, None),
        (1, None),
        (2, 3),
        (3, None),
        (4, 4),
    ]


def test_renames_blank_and_conflicting_columns(read):
    df = read(",AMT,amt,amt,split\nx,1,2,3,y\n")
    assert values(df, "_c0", "AMT_1", "amt", "amt_3", "split_4") == [
        ("x", "1", 2.0, "3", "y")
    ]


def test_handles_bom_and_crlf_line_endings(read):
    assert values(read("\ufefftrans_id,amt\r\n1,2\r\n"), "trans_id", "amt") == [
        (1, 2.0)
    ]


def test_reads_gzip_files(spark, tmp_path):
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(b"amt,trans_id\n2,1\n"))
    assert values(read_transactions(spark, str(tmp_path)), "trans_id", "amt") == [
        (1, 2.0)
    ]


def test_splits_large_file_into_partitions(spark, read):
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read("amt,trans_id\n" + "".join(f"1.5,{n}\n" for n in range(1000)))
        assert df.rdd.getNumPartitions() > 5
        assert values(df, "trans_id") == list(range(1000))


def test_header_detection_reads_only_start_of_each_file(spark, tmp_path):
    records = "".join(f"{n},T{n}\n" for n in range(30_000))
    for column in ("till_a", "till_b"):
        compressed = gzip.compress(f"trans_id,{column}\n{records}".encode())
        for index in range(150):
            # Truncate the file so that reading it to the end would fail.
            (tmp_path / f"{column} {index}.csv.gz").write_bytes(compressed[:-1000])
    layouts = group_files_by_header(spark, str(tmp_path), map_header_to_bronze)
    assert {layout.names[1]: len(layout.paths) for layout in layouts} == {
        "till_a": 150,
        "till_b": 150,
    }


def test_reads_by_directory_when_all_headers_match(spark, tmp_path, read):
    df = read("trans_id,amt\n1,1\n2,2", "", "trans_id,amt\n3,3")
    assert values(df, "amt") == [1, 2, 3]
    (layout,) = group_files_by_header(spark, str(tmp_path), map_header_to_bronze)
    assert layout.paths == str(tmp_path)


def test_reads_from_session_configured_filesystem(spark, tmp_path):
    write_csv(tmp_path / "a.csv", {})
    (tmp_path / "b.csv").write_text("amt,trans_id\n7,2")
    with session_options(
        spark, {"fs.viewfs.mounttable.exports.link./in": tmp_path.as_uri()}
    ):
        assert values(read_transactions(spark, "viewfs://exports/in"), "amt") == [10, 7]


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_transactions(spark, str(tmp_path / "nothing"))


def test_infers_column_types(spark, tmp_path):
    (tmp_path / "export.csv").write_text(",zip,dob\n0,01234,1990-06-15\n")
    df = read_inferred(spark, str(tmp_path))
    assert df.dtypes == [("_c0", "int"), ("zip", "int"), ("dob", "date")]


def test_infers_schema_across_splits_without_data_loss(spark, lake, tmp_path):
    content_by_split = {
        "train": "id,big,at,ok,zip,id\n1, 7 ,2024-01-02,TRUE,01,x\nid,big,at,ok,zip,id\n\n",
        "test": f"zip,at,big,id,void\n1-2,2024-01-02T03:04Z,{10**30},2.5,\n",
    }
    for split, content in content_by_split.items():
        (tmp_path / split).write_text(content)
    bronze_df = layers.build_bronze_splits(spark, replace(lake, infer_types=True))
    expected_types = [
        "double",
        "decimal(38,0)",
        "timestamp_ntz",
        "boolean",
        "string",
        "string",
        "string",
    ]
    assert bronze_df.dtypes == list(
        zip(["id", "big", "at", "ok", "zip", "void", "split"], expected_types)
    )
    assert values(bronze_df, *bronze_df.columns, by="id") == [
        (1.0, 7, datetime(2024, 1, 2), True, "01", None, "train"),
        (2.5, 10**30, datetime(2024, 1, 2, 3, 4), None, "1-2", None, "test"),
    ]


def test_every_restored_part_file_starts_with_header(spark, tmp_path):
    records = [str(n) for n in range(24)]
    restore_files(
        make_csv_lines_df(spark, "trans_id", *records), str(tmp_path), lines_per_part=10
    )
    parts = [path.read_text().splitlines() for path in sorted(tmp_path.rglob("part-*"))]
    assert [part[0] for part in parts] == ["trans_id"] * 3
    assert [line for part in parts for line in part[1:]] == records


def test_splits_can_be_read_independently(spark, lake):
    write_csv(lake.input("train") + "/a.csv", {}, {})
    write_csv(lake.input("test") + "/a.csv", {"amt": 99})
    assert layers.build_bronze_splits(spark, lake).count() == 3
    assert values(read_layer(spark, lake.folder("holdout")), "amt") == [99]


def test_routes_each_record_to_bronze_or_quarantine(spark, lake):
    header = "trans_id,till"
    lines = [header, "1,A", "", header, '2,"B', "3", "4,D,", "x,E", '5,"F,G"', "6,"]
    replace_layer(make_csv_lines_df(spark, *lines), lake.folder("csv_archive"))
    assert values(
        cleaning.quarantine_csv(spark, lake), "line_no", "reason", by="line_no"
    ) == [
        (4, "repeated_header"),
        (5, "bad_quoting"),
        (6, "too_few_fields"),
        (7, "too_many_fields"),
        (8, "bad_number"),
    ]
    bronze_df = read_layer(spark, lake.folder("bronze_splits"))
    assert values(bronze_df, "trans_id", "till") == [(1, "A"), (5, "F,G"), (6, None)]
