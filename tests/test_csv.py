"""Tests for reading and writing CSV files on disk. The malformed lines are synthetic."""

import csv
import gzip
import itertools
import math
import random
from datetime import datetime
from unittest.mock import patch

import pytest

from leanrows.limits import BROADCAST_BYTES, ROWS_PER_RANGE
from leanrows.plans.conversion import convert_csv
from leanrows.plans.optimize import optimize_csv
from leanrows.queries.storage import format_comparison, narrowed_format_comparison
from leanrows.sources import csv_multiline
from leanrows.sources.csv_lines import CheckedLines
from leanrows.sources.csv_reader import CsvFormat, read_csv
from leanrows.sources.csv_writer import read_written_csv, write_csv
from leanrows.sources.files import write_bytes
from leanrows.sources.parquet import read_table
from tests.comparing import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    collect_values,
)
from tests.csv_by_character import read_by_character
from tests.measuring import task_totals


def test_infers_schema_from_all_values(spark, tmp_path):
    path = tmp_path / "input.csv"
    path.write_text(
        "\N{BYTE ORDER MARK}id,n,flag,full.name,ts,nothing\r\n"
        '1,5,True,"a,""b""",2020-03-08 02:30:00\r\n'
        "\r\n"
        "2,NA,False,,2020-01-01 00:00:01,\r\n"
        '3,0.5,true,"null"'
    )
    records = read_csv(spark, str(path)).records
    expected_types = [
        "bigint",
        "bigint",
        "double",
        "boolean",
        "string",
        "timestamp_ntz",
        "double",
    ]
    assert records.dtypes == list(
        zip(["row_id", "id", "n", "flag", "full.name", "ts", "nothing"], expected_types)
    )
    assert sorted(collect_rows(records)) == [
        (0, 1, 5.0, True, 'a,"b"', datetime(2020, 3, 8, 2, 30), None),
        (1, 2, None, False, None, datetime(2020, 1, 1, 0, 0, 1), None),
        (2, 3, 0.5, True, None, None, None),
    ]


def test_rejected_records_include_line_number_text_and_reason(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'row_id,b\n1,1\n2,"open\n3,3,3\n4,300\n\nrow_id,b\n5,5\n'
    )
    valid_df, rejected_df = convert_csv(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), {"b": "tinyint"}
    )
    assert valid_df.dtypes == [
        ("_row_id", "bigint"),
        ("row_id", "bigint"),
        ("b", "tinyint"),
    ]
    assert_same_rows(valid_df, [(0, 1, 1), (1, 5, 5)])
    assert sorted(collect_rows(rejected_df.drop("file"))) == [
        (3, 1, '2,"open', "quoting", None),
        (4, 1, "3,3,3", "surplus_fields", None),
        (5, 1, "4,300", "bad_value", "b"),
        (7, 1, "row_id,b", "bad_value", "b"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 1])
def test_preserves_row_order_across_splits_files_and_compression(
    spark, tmp_path, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    parts = {
        "part-2.csv": range(20),
        "part-9.csv.gz": range(20, 500),
        "part-10.csv": range(500, 1_500),
        "part-11.csv": [],
    }
    for name, numbers in parts.items():
        content = (
            "n\n" + "".join(f"{n}\n" + '"broken\n' * (n % 50 == 0) for n in numbers)
        ).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    assert sorted(collect_rows(read_csv(spark, str(tmp_path)).records)) == [
        (n, n) for n in range(1_500)
    ]


def test_parsed_lines_are_staged_in_shared_storage_and_profiled_without_shuffle(
    spark, tmp_path, configure
):
    configure(BROADCAST_BYTES, 1)
    (tmp_path / "in.csv").write_text('n,text\n0,"two\nlines"\n1,one\n')
    source = read_csv(spark, str(tmp_path))
    (tmp_path / "in.csv").write_text("")
    assert sorted(collect_rows(source.records)) == [(0, 0, "two\nlines"), (1, 1, "one")]
    assert_same_rows(source.unnumbered, source.records.drop("row_id"))
    assert not any(
        operator in physical_plan(source.unnumbered)
        for operator in ("Exchange", "InMemoryTableScan", "Arrow")
    )


def test_parses_multiline_fields_unless_disabled_by_format(spark, tmp_path):
    content = (
        '\N{BYTE ORDER MARK}\r\n\nn,text\r\n1,"two\r\nlines"\r\n2,stray"\r\n\r\n3,x\r'
    )
    (tmp_path / "in.csv").write_bytes(content.encode())
    multiline_source = read_csv(spark, str(tmp_path))
    assert_same_rows(multiline_source.records, [(0, 1, "two\r\nlines"), (1, 3, "x")])
    assert_same_rows(
        multiline_source.rejected.select("line_no", "line_text"), [(6, '2,stray"')]
    )
    single_line_source = read_csv(
        spark, str(tmp_path), csv_format=CsvFormat(record_end="\n")
    )
    assert_same_rows(single_line_source.records, [(0, 3, "x")])


@pytest.mark.parametrize(
    ("split_bytes", "block_lines"),
    [(10**8, 250_000), (700, 2)],
    ids=["whole", "in pieces"],
)
def test_records_match_reference_parser(
    spark, tmp_path, configure, monkeypatch, split_bytes, block_lines
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", 1)
    monkeypatch.setattr(csv_multiline, "_BLOCK_LINES", block_lines)
    header = 'a,"b\nc"'
    fragments = [
        "1,x",
        '2,"x"',
        '3,"open',
        'closed"',
        '"',
        '"',
        '",x',
        '","',
        'x""x',
        'stray"x',
        '"x",',
        "",
        "cr\rx",
    ]
    rng, expected = random.Random(5), []
    for name in ("1.csv", "2.csv"):
        lines = rng.choices(
            [*fragments, header, "\n".join(["no quote"] * 300)],
            [50] * len(fragments) + [5, 1],
            k=1_500,
        )
        body = "".join(
            rng.choice(["\n", "\r\n"]) + line for line in [*lines, '4,"never closed']
        )
        content = "\n" * 800 + header + body
        (tmp_path / name).write_bytes(content.encode())
        expected += read_by_character(content)[1:]
    assert max(line_count for _, line_count, _ in expected) > 300

    source = read_csv(spark, str(tmp_path), infer=False, locate=True)
    valid = [
        (*location, fields)
        for *location, fields in expected
        if fields and len(fields) <= 2
    ]
    padded = [
        (*location, *[field or None for field in [*fields, ""][:2]])
        for *location, fields in valid
    ]
    assert sorted(collect_rows(source.records)) == [
        (row_id, *record) for row_id, record in enumerate(padded)
    ]
    assert_same_rows(source.unnumbered, [record[2:] for record in padded])
    expected_rejects = [
        (*location, "quoting") for *location, fields in expected if fields is None
    ]
    expected_rejects += [
        (*location, "surplus_fields")
        for *location, fields in expected
        if fields and len(fields) > 2
    ]
    assert_same_rows(
        source.rejected.select("line_no", "line_count", "reason"), expected_rejects
    )


@pytest.mark.parametrize(
    ("files", "types", "message"),
    [
        ([""], None, "does not start with a header"),
        (["a,A\n1,2"], None, "repeats a column name"),
        (["a\n1"], {"b": "int"}, "the header lacks: b"),
        (["a,b\n1,2", "b,a\n1,2"], None, "header differs"),
    ],
)
def test_rejects_invalid_headers(spark, tmp_path, files, types, message):
    for index, content in enumerate(files):
        (tmp_path / f"{index}.csv").write_text(content)
    with pytest.raises(ValueError, match=message):
        read_csv(spark, str(tmp_path), types)


@pytest.mark.parametrize("output_format", ["parquet", "csv"])
def test_supports_arbitrary_column_names(spark, tmp_path, output_format):
    names = [
        "",
        "a.b",
        "`tick`",
        " padded ",
        "*",
        'say "x", y',
        "label",
        "column_name",
        "reason",
        "_index",
        "_file",
    ]
    with (tmp_path / "in.csv").open("w", newline="") as file:
        csv.writer(file).writerows([[*names, "n.`"], [*"abcdefghijk", 7]])
    optimized = optimize_csv(
        spark, str(tmp_path / "in.csv"), output_format=output_format
    )
    assert optimized.table.columns == ["row_id", *names, "n.`"]
    assert collect_values(optimized.columns, "new_type") == ["category"] * len(
        names
    ) + ["tinyint"]
    assert_same_rows(optimized.table, [(0, *"abcdefghijk", 7)])


def test_export_round_trips_special_character_combinations(spark, table, tmp_path):
    characters = 'a",\n\r\0\\ #\N{BYTE ORDER MARK}'
    texts = [
        "".join(text)
        for length in range(1, 5)
        for text in itertools.product(characters, repeat=length)
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    write_csv(
        table("first string, n int, last string", rows),
        str(tmp_path),
        rows_per_file=1_000,
    )
    assert_same_rows(read_written_csv(spark, str(tmp_path)), rows)
    assert_same_rows(read_csv(spark, str(tmp_path)).unnumbered, rows)

    stdlib_rows = []
    for path in tmp_path.glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == ["first", "n", "last"] and len(records) <= 1_000
        stdlib_rows += [(first, int(index), last) for first, index, last in records]
    assert_same_rows(stdlib_rows, rows)


def test_export_without_line_breaks_is_read_once_and_skips_reject_scan(spark, tmp_path):
    df = spark.range(1_000).selectExpr("id", "concat('\"', id, ',') AS text")
    write_csv(df, str(tmp_path / "export"))
    with task_totals(spark, tmp_path / "events") as totals:
        source = read_csv(spark, str(tmp_path / "export"))
    assert 1_000 < totals["rows_read"] < 3 * 1_000
    assert "FileScan" not in physical_plan(source.rejected)
    assert_same_rows(source.unnumbered, df)


@pytest.mark.parametrize(
    "texts", [[], [None, None, "a", "a", 'lone "', "cr\r"], [None, "two\nlines"]]
)
def test_export_with_edge_case_strings_is_parsed_once(spark, table, tmp_path, texts):
    write_csv(table("text string", texts), str(tmp_path))
    with patch.object(CheckedLines, "of", wraps=CheckedLines.of) as parse_spy:
        source = read_csv(spark, str(tmp_path))
    assert parse_spy.call_count == 1 and source.rejected.isEmpty()
    assert_same_rows(source.unnumbered, [(text,) for text in texts])


@pytest.mark.parametrize("header", ["n,text", 'n,"new\nname"'])
def test_detects_multiline_and_malformed_records_in_modified_export(
    spark, table, tmp_path, header
):
    write_csv(
        table("n bigint, text string", [(0, "one line")]).coalesce(1), str(tmp_path)
    )
    (path,) = tmp_path.glob("part-*")
    write_bytes(spark, str(path), f'{header}\n1,"two\r\n2,lines"\r\n3,"open\n'.encode())
    source = read_csv(spark, str(tmp_path))
    assert_same_rows(source.records, [(0, 1, "two\r\n2,lines")])
    assert_same_rows(
        source.rejected.select("line_text", "reason"), [('3,"open', "quoting")]
    )


def test_export_round_trips_atomic_and_complex_types_with_both_readers(
    spark, table, tmp_path
):
    timestamp = datetime(2020, 3, 8, 2, 30, 0, 1)
    schema = "x double, t timestamp_ntz, raw binary, items array<int>, s struct<at:timestamp_ntz>, m map<int,string>"
    df = table(
        schema,
        [
            (
                -math.inf,
                timestamp,
                bytes(range(200)),
                [7, None],
                {"at": timestamp},
                [(1, "NA")],
            ),
            (None,) * 6,
        ],
    )
    write_csv(df, str(tmp_path / "export"))
    assert_same_rows(read_written_csv(spark, str(tmp_path / "export")), df)
    assert_same_rows(
        convert_csv(spark, str(tmp_path / "export"), str(tmp_path / "out")).rows.drop(
            "row_id"
        ),
        df,
    )


@pytest.mark.parametrize(("rows_per_file", "rows_per_range"), [(100, 250), (1, 10_000)])
def test_part_files_sorted_by_name_preserve_requested_order(
    table, tmp_path, configure, rows_per_file, rows_per_range
):
    configure(ROWS_PER_RANGE, rows_per_range)
    sorted_rows = [(group, n) for group in (1, 2, None) for n in range(340)]
    df = table("g int, n int", random.Random(1).sample(sorted_rows, len(sorted_rows)))
    write_csv(df, str(tmp_path), rows_per_file, order_by=["g", "n"])
    lines = [
        line
        for path in sorted(tmp_path.glob("part-*"))
        for line in path.read_text().splitlines()[1:]
    ]
    assert lines == [f"{group or ''},{n}" for group, n in sorted_rows]


def test_export_preserves_all_null_rows_and_overwrites_existing_output(
    spark, table, tmp_path
):
    for rows in ([("NA",), (None,)], []):
        write_csv(table("only string", rows), str(tmp_path))
        assert_same_rows(read_written_csv(spark, str(tmp_path)), rows)


def test_csv_and_parquet_preserve_row_count_and_text_bytes(spark, awkward_dir):
    readings = collect_rows(read_table(spark, awkward_dir, "readings_wide"))
    text_bytes = sum(
        len(value.encode())
        for row in readings
        for value in row
        if isinstance(value, str)
    )
    report = format_comparison(spark, awkward_dir).first()
    assert report[:4] == (len(readings), len(readings), text_bytes, text_bytes)
    assert (
        min(report) > 0
        and report.compression_ratio == report.csv_size_mb / report.parquet_size_mb
    )


def test_type_narrowing_preserves_row_count_and_text_bytes(spark, awkward_dir):
    reports = {
        report.types: report
        for report in narrowed_format_comparison(spark, awkward_dir).collect()
    }
    assert reports["stored"][1:5] == reports["narrowed"][1:5]
    assert reports["stored"].parquet_size_mb > reports["narrowed"].parquet_size_mb
