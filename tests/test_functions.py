from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest

from leanrows.functions import missing, scalar
from leanrows.functions.parsing import infer_kind, try_parse
from leanrows.functions.sizes import narrowest_integer_type
from leanrows.functions.statistics import summary_stats
from tests.comparing import collect_rows, collect_values


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            scalar.quadratic,
            [(-1.0, 0.0), (0.0, 1.0), (2.0, 9.0), (inf, inf), (-inf, None)],
        ),
        (scalar.piecewise_scale, [(50.0, 25.0), (52.0, 78.0)]),
        (scalar.clip, [(19.0, 19.0), (21.0, 20.0), (-inf, -inf)]),
        (lambda x: scalar.clip(x, upper=None, lower=0), [(-1.0, 0.0), (99.0, 99.0)]),
        (
            scalar.round_half_even,
            [(0.125, 0.12), (0.375, 0.38), (0.015, 0.02), (inf, inf)],
        ),
        (missing.finite, [(1.5, 1.5), (inf, None), (-inf, None)]),
    ],
)
def test_numeric_functions_propagate_missing_values(table, function, cases):
    inputs, expected = zip(*cases, (None, None), (nan, None))
    assert collect_values(table("`a.b` double", inputs), function("a.b")) == list(
        expected
    )


def test_division_by_zero_returns_signed_infinity_or_null(table):
    df = table(
        "a double, b double",
        [(1.0, 0.0), (-1.0, -0.0), (0.0, 0.0), (inf, inf), (1.0, None), (1.0, -4.0)],
    )
    assert collect_values(df, scalar.safe_divide("a", "b")) == [
        inf,
        -inf,
        None,
        None,
        None,
        -0.25,
    ]
    assert collect_values(df, scalar.divide_or_null("a", "b")) == [
        None,
        None,
        None,
        None,
        None,
        -0.25,
    ]


def test_replace_value_and_fill_missing(table):
    df = table("x double", [0.0, 2.0, None, nan])
    assert collect_values(
        df, missing.replace_value(missing.measure("x"), 0.0, 1.0)
    ) == [1.0, 2.0, None, None]
    assert collect_values(df, missing.fill_missing("x", 1.0)) == [0.0, 2.0, 1.0, 1.0]


def test_indicator_requires_exact_match(table):
    assert collect_values(
        table("x string", ["active", "Active", "active ", None]), scalar.indicator("x")
    ) == [1, 0, 0, 0]


def test_format_timestamp_preserves_time_in_dst_gap(table):
    df = table("x timestamp_ntz", [datetime(2020, 3, 8, 2, 30, 0, 999_999), None])
    assert collect_values(df, scalar.format_timestamp("x")) == [
        "2020-03-08 02:30:00",
        None,
    ]


@pytest.mark.parametrize(
    ("dtype", "cases"),
    [
        (
            "tinyint",
            {
                "+3": 3,
                "007": 7,
                "-128": -128,
                "128": None,
                " 1": None,
                "1.0": None,
                "1\n": None,
            },
        ),
        (
            "double",
            {
                "2E1": 20.0,
                ".5": 0.5,
                "1.": 1.0,
                "1e999": inf,
                "1d": None,
                "Infinity": None,
                "0x1p3": None,
            },
        ),
        ("float", {"1.00000017881393432617187499": 1 + 2**-23, "-1e39": -inf}),
        ("decimal(4,2)", {"1.5": Decimal("1.50"), "100": None}),
        ("boolean", {"tRuE": True, "false": False, "yes": None, "1": None}),
        ("date", {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "2020": None}),
        (
            "timestamp_ntz",
            {
                "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
                "2020-01-01T00:00:00": None,
            },
        ),
    ],
)
def test_parsing_is_strict(table, dtype, cases):
    assert collect_values(
        table("x string", list(cases)), try_parse("x", dtype)
    ) == list(cases.values())


def test_parsing_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="cannot read text as"):
        try_parse("x", "array<int>")


def test_infer_kind_returns_first_matching_type(table):
    cases = {
        "9223372036854775807": "integer",
        "9223372036854775808": "number",
        "TRUE": "boolean",
        "2020-01-01 00:00:00": "timestamp",
        "2020-02-30 00:00:00": "text",
        None: None,
    }
    assert collect_values(table("x string", list(cases)), infer_kind("x")) == list(
        cases.values()
    )


def test_narrowest_integer_type_uses_inclusive_bounds(table):
    cases = {
        (-128, 127): "tinyint",
        (-129, 0): "smallint",
        (0, 128): "smallint",
        (-32_768, 32_767): "smallint",
        (0, 32_768): "int",
        (-(2**31), 2**31 - 1): "int",
        (0, 2**31): "bigint",
        (None, None): "bigint",
    }
    assert collect_values(
        table("a bigint, b bigint", list(cases)), narrowest_integer_type("a", "b")
    ) == list(cases.values())


def test_constant_column_has_exact_mean_and_zero_stddev(table):
    df = table("x double", [0.1] * 1_001 + [None, nan])
    assert collect_rows(df.agg(*summary_stats("x"))) == [(0.1, 0.0, 0.1, 0.1)]
