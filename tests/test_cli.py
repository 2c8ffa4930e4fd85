import json
from pathlib import Path

import pytest

from leanrows.cli import main
from leanrows.operators.narrowing import NarrowingConfig
from leanrows.plans.encoding import read_decoded
from leanrows.plans.incremental import IncrementalDictionaries
from leanrows.queries import streams, summaries, updates
from leanrows.settings import Settings, load_settings
from leanrows.sources.csv_writer import read_written_csv
from leanrows.sources.parquet import table_path
from tests.comparing import assert_matches_sql, assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_default_config_matches_default_settings():
    assert (
        load_settings(Path(__file__).parents[1] / "configs" / "default.toml")
        == Settings()
    )


def test_settings_precedence_is_arguments_then_config_then_defaults(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "config.yaml"
    sections = ["pipeline: {n_rows: 5, seed: 1}", "benchmark: {output_dir: b}"]
    path.write_text("\n".join([*sections, "optimization: {downcast_floats: false}"]))
    expected = Settings(
        n_rows=5,
        seed=2,
        benchmark_dir="b",
        narrowing=NarrowingConfig(downcast_floats=False),
    )
    assert load_settings(path, seed=2, n_rows=None) == expected


@pytest.mark.parametrize(
    "config",
    [
        {"outputs": {}},
        {"pipeline": {"rows": 5}},
        {"pipeline": {"seed": "1"}},
        {"pipeline": {"seed": True}},
    ],
)
def test_rejects_invalid_config(tmp_path, config):
    (tmp_path / "config.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        load_settings(tmp_path / "config.json")


def test_run_loads_settings_from_config(tmp_path, capsys):
    config = tmp_path / "config.toml"
    config.write_text(
        f'[pipeline]\npreset = "partitioned"\nn_rows = 300\n[output]\noutput_dir = "{tmp_path}/out"'
    )
    assert main(["--config", str(config), "run"]) == 0
    assert "300 enriched rows" in capsys.readouterr().out
    assert (
        json.loads((tmp_path / "out" / "report.json").read_text())["preset"]
        == "partitioned"
    )


def test_optimize_writes_to_input_directory(spark, tmp_path, capsys):
    (tmp_path / "data.csv").write_text("n,label\n1,a\n300,b\n1,2,3\n")
    assert main(["optimize", "--input", str(tmp_path / "data.csv")]) == 0
    optimized_df = read_written_csv(spark, str(tmp_path / "data_optimized.csv"))
    assert dict(optimized_df.dtypes)["n"] == "smallint"
    assert_same_rows(optimized_df, [(0, 1, "a"), (1, 300, "b")])
    stdout = capsys.readouterr().out
    assert "1 malformed" in stdout and "% saved" in stdout


def test_convert_accepts_column_type_overrides(spark, tmp_path):
    (tmp_path / "data.csv").write_text("a,b\n1,2\n")
    path_args = [
        "--input",
        str(tmp_path / "data.csv"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["convert", *path_args, "--type", "b=float"]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).dtypes == [
        ("row_id", "bigint"),
        ("a", "bigint"),
        ("b", "float"),
    ]


def test_compare_writes_results_and_markdown_report(sample_dir, tmp_path):
    assert (
        main(
            [
                "compare",
                "--input",
                table_path(sample_dir, "run_log"),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    lines = [
        line
        for path in (tmp_path / "results").glob("part-*")
        for line in path.read_text().splitlines()
    ]
    results = [json.loads(line) for line in lines]
    report = "".join(
        path.read_text() for path in sorted((tmp_path / "report").glob("part-*"))
    )
    assert report.startswith("# Latest runs compared with `slow`")
    for result in results:
        assert f"| `{result['run_name']}` | {result['n_rows']:,} |" in report
        assert all(
            f"- {stage}: " in report
            for stage in result["timing"] or {}
            if stage != "total"
        )


def test_profile_shows_sizes_and_savings(awkward_dir, capsys):
    assert main(["profile", "--input", table_path(awkward_dir, "documents")]) == 0
    assert "savings_percent" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["run", "optimize", "profile", "compare"])
def test_missing_input_returns_error(tmp_path, capsys, command):
    assert main([command, "--input", str(tmp_path / "absent")]) == 1
    assert "input not found" in capsys.readouterr().err


def test_generated_readings_are_valid_and_round_trip_through_csv(
    spark, tmp_path, capsys
):
    readings_path = str(tmp_path / "readings")
    export_path = str(tmp_path / "export")
    assert main(["generate", "wide", "--rows", "50", "--output", readings_path]) == 0
    assert main(["validate", "--input", readings_path]) == 0
    assert capsys.readouterr().out.replace(" ", "").count("|0|50|0|") == 14
    assert main(["export", "--input", readings_path, "--output", export_path]) == 0
    assert_same_rows(
        read_written_csv(spark, export_path),
        spark.read.parquet(readings_path),
        tolerance=0,
    )
    assert (
        main(
            ["formats", "--input", readings_path, "--output", str(tmp_path / "formats")]
        )
        == 0
    )
    assert "compression_ratio" in capsys.readouterr().out


def test_update_from_feed_requires_existing_result(spark, awkward_dir, tmp_path):
    update_args = ["update", "dictionaries", "--output", str(tmp_path / "stored")]
    feed_args = ["--feed", table_path(awkward_dir, "reading_feed")]
    assert main(update_args) == main([*update_args, *feed_args]) == 1
    assert (
        main([*update_args, "--readings", table_path(awkward_dir, "readings_wide")])
        == main([*update_args, *feed_args])
        == 0
    )
    dictionaries_df = IncrementalDictionaries(spark, str(tmp_path / "stored")).read()
    assert_matches_sql(dictionaries_df, updates.EXTENDED_DICTIONARIES_SQL, awkward_dir)


def test_stream_processes_available_data_and_stops(spark, awkward_dir, tmp_path):
    stream_args = [
        "stream",
        "selected",
        "--input",
        table_path(awkward_dir, "reading_feed"),
        "--output",
        str(tmp_path),
    ]
    assert main(stream_args) == 1
    assert (
        main([*stream_args, "--readings", table_path(awkward_dir, "readings_wide")])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "selected")),
        streams.SELECTED_MESSAGES_SQL,
        awkward_dir,
    )


def test_builtin_query_runs_by_name(spark, awkward_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert summaries.top_k.__doc__ in capsys.readouterr().out
    assert (
        main(["query", "top_k", "--input", awkward_dir, "--output", str(tmp_path)]) == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), summaries.TOP_SCORES_SQL, awkward_dir
    )


def test_compacts_splits_and_imputes_flags_for_wide_readings(
    spark, awkward_dir, tmp_path, capsys
):
    wide_path = table_path(awkward_dir, "readings_wide")
    compact_path = str(tmp_path / "compact" / "readings")
    assert (
        main(["compact", "--input", wide_path, "--output", str(tmp_path / "compact")])
        == 0
    )
    row_count = spark.read.parquet(compact_path).count()
    assert (
        f"{spark.read.parquet(wide_path).count() - row_count:,} set aside"
        in capsys.readouterr().out
    )

    assert (
        main(
            [
                "split",
                "--input",
                compact_path,
                "--parts",
                "3",
                "--output",
                str(tmp_path / "ranges"),
            ]
        )
        == 0
    )
    assert len(list((tmp_path / "ranges").glob("partition_no=*"))) == 3

    flags_args = [
        "flags",
        "--input",
        compact_path,
        "--model",
        str(tmp_path / "model.json"),
        "--output",
        str(tmp_path / "scored"),
    ]
    assert [main(flags_args), main([*flags_args, "--learn"]), main(flags_args)] == [
        1,
        0,
        0,
    ]
    assert (
        spark.read.parquet(str(tmp_path / "scored"))
        .filter("filled_flag IS NOT NULL")
        .count()
        == row_count
    )


def test_encoded_table_round_trips(spark, awkward_dir, tmp_path):
    documents_path = table_path(awkward_dir, "documents")
    encode_args = [
        "encode",
        "--input",
        documents_path,
        "--output",
        str(tmp_path),
        "--columns",
    ]
    assert [main([*encode_args, "doc_id"]), main([*encode_args, "text", "lang"])] == [
        1,
        0,
    ]
    assert_same_rows(
        read_decoded(spark, str(tmp_path)), spark.read.parquet(documents_path)
    )


def test_score_preserves_all_columns_of_selected_records(spark, tmp_path):
    lines = [
        "value_a,value_b,category_a,category_b,is_flagged,note",
        "0,9,A,low,true",
        '"',
        "2,31,A,high,TRUE,kept",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    assert (
        main(
            [
                "score",
                "--input",
                str(tmp_path / "in.csv"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    expected = [(1, 2.0, 31.0, "A", "high", True, "kept", 1.0, 2**0.5, 2**-0.5)]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out" / "kept")), expected)
