import json
import math

import pytest
from pyspark.sql.functions import col, raise_error

from leanrows.limits import BROADCAST_BYTES, ROWS_PER_RANGE
from leanrows.operators.categories import (
    build_dictionaries,
    decode,
    get_dictionary,
    encode,
)
from leanrows.operators.narrowing import (
    NarrowingConfig,
    narrow_types,
    plan_narrowing,
    plan_savings,
)
from leanrows.operators.profiling import (
    profile_float_precision_loss,
    compute_table_size,
    compute_integer_bounds,
)
from leanrows.operators.schema import SchemaError, conform, replace_nan_with_null
from leanrows.plans.conversion import to_compact
from leanrows.plans.encoding import read_decoded, write_encoded
from leanrows.plans.optimize import optimize_table
from leanrows.queries.narrowing import optimize_types
from leanrows.sources.files import REPORT_FILE
from leanrows.sources.parquet import read_table
from leanrows.sources.workspace import materialize
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def mixed(table):
    schema = "`n.1` bigint, kept int, `x y` double, label string, items array<bigint>"
    rows = [
        (127, 1, 16_777_217.0, "low", [1]),
        (None, 2, 1e300, "high", None),
        (0, 3, math.nan, None, []),
    ]
    return table(schema, rows)


def test_narrow_types_handles_mixed_types_and_special_column_names(mixed):
    narrowed_df = narrow_types(mixed)
    assert [dtype for _, dtype in narrowed_df.dtypes] == [
        "tinyint",
        "int",
        "float",
        "string",
        "array<bigint>",
    ]
    assert get_dictionary(narrowed_df.schema["label"]) == ["high", "low"]
    expected = [
        (127, 1, 16_777_216.0, "low", [1]),
        (None, 2, math.inf, "high", None),
        (0, 3, None, None, []),
    ]
    assert collect_rows(narrowed_df) == expected


def test_config_flags_disable_narrowing(mixed):
    assert (
        narrow_types(mixed, NarrowingConfig(False, False, False)).schema == mixed.schema
    )


def test_category_threshold_is_exact_and_ignores_nulls(spark):
    df = spark.range(300).selectExpr(
        "string(nullif(id % 100, 0)) AS of_99", "string(id % 100) AS of_100"
    )
    assert [step.new_type for step in plan_narrowing(df).collect()] == [
        "category",
        "string",
    ]


def test_dry_run_predicts_narrowed_size(table):
    df = table("n bigint, x double, s string", [(1, 1.0, "ab")] * 4)
    assert_same_rows(
        plan_savings(plan_narrowing(df)), [(88e-6, 30e-6, 58e-6, 100 * 58 / 88)]
    )
    assert compute_table_size(narrow_types(df)).first().size_bytes == 30


def test_profiles_are_empty_without_matching_column_types(table):
    df = table("flag boolean", [True])
    assert (
        compute_integer_bounds(df).isEmpty()
        and profile_float_precision_loss(df).isEmpty()
    )


@pytest.mark.parametrize("output_format", ["parquet", "csv"])
def test_optimize_table_persists_types_dictionaries_and_savings(
    spark, mixed, tmp_path, output_format
):
    optimized = optimize_table(
        mixed.drop("items"), str(tmp_path), output_format=output_format
    )
    stored_df = (
        spark.read.parquet(str(tmp_path))
        if output_format == "parquet"
        else optimized.table
    )
    assert get_dictionary(stored_df.schema["label"]) == ["high", "low"]
    assert_same_rows(stored_df, narrow_types(mixed.drop("items")))
    report = json.loads((tmp_path / REPORT_FILE).read_text())
    assert report["savings_percent"] == optimized.savings["savings_percent"] > 0


def test_narrowing_readings_loses_precision_only_for_doubles(spark, awkward_dir):
    readings_df = read_table(spark, awkward_dir, "readings_wide")
    float_casts = {
        name: col(name).cast("float")
        for name, dtype in readings_df.dtypes
        if dtype == "double"
    }
    narrowed_df = optimize_types(spark, awkward_dir)
    integer_types = [
        dict(narrowed_df.dtypes)[name]
        for name in ("row_id", "quantity", "score", "priority")
    ]
    assert integer_types == ["bigint", "smallint", "smallint", "bigint"]
    assert_same_rows(
        narrowed_df, replace_nan_with_null(readings_df.withColumns(float_casts))
    )


def test_large_dictionary_encoding_round_trips(table, configure):
    configure(ROWS_PER_RANGE, 200)
    configure(BROADCAST_BYTES, 1_000)
    texts = [
        None,
        "",
        "\U0001f600",
        "￮",
        *["hot"] * 300,
        *(f"v{n}" for n in range(600)),
    ]
    df = table(
        "id int, many string, few string",
        [(n, text, "ab"[n % 2]) for n, text in enumerate(texts)],
    )
    dictionaries_df = materialize(build_dictionaries(df, ["many", "few"]))
    encoded_df = materialize(encode(df, dictionaries_df, ["many", "few"]))
    codes = {label: code for code, label in enumerate(sorted(set(texts) - {None}))}
    assert_same_rows(
        encoded_df, [(n, codes.get(text, -1), n % 2) for n, text in enumerate(texts)]
    )
    assert_same_rows(decode(encoded_df, dictionaries_df, ["many", "few"]), df)


def test_read_decoded_rejects_partially_overwritten_output(spark, tmp_path):
    df = spark.range(2).withColumn("label", col("id").cast("string"))
    write_encoded(df, ["label"], str(tmp_path))
    with pytest.raises(Exception, match="executor lost"):
        write_encoded(
            df.withColumn("id", raise_error("executor lost").cast("bigint")),
            ["label"],
            str(tmp_path),
        )
    with pytest.raises(ValueError, match="not written completely"):
        read_decoded(spark, str(tmp_path))


def test_every_reading_is_converted_or_quarantined_unchanged(spark, awkward_dir):
    readings_df = read_table(spark, awkward_dir, "readings_wide")
    converted_df, quarantined_df = to_compact(readings_df)
    assert_same_rows(
        quarantined_df.drop("reason"), readings_df.join(converted_df, "row_id", "anti")
    )
    expected_reasons = {
        "quantity is not a tinyint",
        "is_flagged is not a boolean",
        "date_str is not a timestamp_ntz",
    }
    assert {row.reason for row in quarantined_df.collect()} == expected_reasons


def test_schema_validation_reports_all_errors(table):
    with pytest.raises(
        SchemaError, match=r"a is bigint, expected int; b \(string\) is absent"
    ):
        conform(table("a bigint", [1]), {"a": "int", "b": "string"})
