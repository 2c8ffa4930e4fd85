"""Downcasting each column to the narrowest type that fits its values.

Spark resolves the schema before reading any data, so narrowing takes two steps: :func:`plan_narrowing`
profiles the table, and :func:`apply_narrowing_plan` casts it.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, struct, when, zeroifnull

from leanrows.functions.columns import col, quoted
from leanrows.functions.missing import nan_to_null
from leanrows.functions.scalar import divide_or_null
from leanrows.functions.sizes import (
    FIXED_WIDTHS,
    category_code_width,
    integer_width,
    bytes_to_mb,
    narrowest_integer_type,
)
from leanrows.operators.categories import as_category
from leanrows.operators.profiling import is_category, profile
from leanrows.operators.schema import columns_of_type, select_by_type
from leanrows.sources.literals import literal_array

CATEGORY_TYPE = "category"
CATEGORY_THRESHOLD = 100


@dataclass(frozen=True)
class NarrowingConfig:
    """Options that control which columns are narrowed.

    :param downcast_floats: cast doubles to floats. The resulting precision loss is not checked.
    :param downcast_ints: cast bigints to the narrowest integer type that fits all their values.
    :param convert_objects: convert string columns with fewer than ``category_threshold`` distinct values to categories.
    """

    downcast_floats: bool = True
    downcast_ints: bool = True
    convert_objects: bool = True
    category_threshold: int = CATEGORY_THRESHOLD


def _plan_column_narrowing(stats: Column, config: Column) -> Column:
    """Return ``new_type`` and ``bytes_after`` for a profiled column, given a struct of :class:`NarrowingConfig` fields."""

    def build_result(new_type: Column | str, size_bytes: Column) -> Column:
        return struct(lit(new_type).alias("new_type"), size_bytes.alias("bytes_after"))

    row_count = stats["row_count"]
    distinct_values = stats["distinct_values"]
    integer_type = narrowest_integer_type(stats["min_value"], stats["max_value"])
    return (
        when(
            config["downcast_floats"] & (stats["dtype"] == "double"),
            build_result("float", row_count * FIXED_WIDTHS["float"]),
        )
        .when(
            config["downcast_ints"] & (stats["dtype"] == "bigint"),
            build_result(integer_type, row_count * integer_width(integer_type)),
        )
        .when(
            config["convert_objects"]
            & is_category(distinct_values, config["category_threshold"]),
            build_result(
                CATEGORY_TYPE,
                row_count * category_code_width(distinct_values)
                + stats["dictionary_bytes"],
            ),
        )
        .otherwise(build_result(stats["dtype"], stats["size_bytes"]))
    )


def plan_narrowing(
    df: DataFrame, config: NarrowingConfig = NarrowingConfig(), dry_run: bool = False
) -> DataFrame:
    """Return one row per column with its type and size before and after, its integer bounds and any ``dictionary``.

    :param dry_run: skip collecting dictionaries. The resulting plan reports the savings but cannot be applied.
    """
    profile_df = profile(
        df,
        config.category_threshold if config.convert_objects else 0,
        with_dictionaries=not dry_run,
    )
    config_struct = struct(
        *[lit(value).alias(name) for name, value in asdict(config).items()]
    )
    plan_df = profile_df.withColumns(
        {"profile": struct(*profile_df.columns), "settings": config_struct}
    ).withColumn(
        "narrowed", _plan_column_narrowing(F.col("profile"), F.col("settings"))
    )
    return plan_df.select(
        "column_name",
        F.col("dtype").alias("old_type"),
        "narrowed.new_type",
        F.col("size_bytes").alias("bytes_before"),
        "narrowed.bytes_after",
        "min_value",
        "max_value",
        "dictionary",
    )


def apply_narrowing_plan(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Cast ``df`` using a plan built from the same data. Columns not in the plan are unchanged."""
    casts = {}
    for column_plan in plan_df.filter("new_type != old_type").collect():
        name = column_plan.column_name
        if column_plan.new_type == CATEGORY_TYPE:
            casts[name] = as_category(name, name, column_plan.dictionary)
        elif column_plan.new_type == "float":
            casts[name] = _cast_to_float(name)
        else:
            casts[name] = col(name).cast(column_plan.new_type).alias(name)
    return df.select(*[casts.get(name, quoted(name)) for name in df.columns])


def narrow_types(
    df: DataFrame, config: NarrowingConfig = NarrowingConfig()
) -> DataFrame:
    """Plan and apply type narrowing for all columns of ``df``."""
    return apply_narrowing_plan(df, plan_narrowing(df, config))


def narrow_floats(df: DataFrame) -> DataFrame:
    """Downcast every double column to float without a scan. Values that overflow become infinity."""
    return df.withColumns(
        {name: _cast_to_float(name) for name in columns_of_type(df, "double")}
    )


def narrow_integers(df: DataFrame) -> DataFrame:
    """Downcast every bigint column to the narrowest integer type that fits. Only those columns are scanned."""
    return apply_narrowing_plan(df, plan_narrowing(select_by_type(df, "bigint")))


def _cast_to_float(name: str) -> Column:
    return nan_to_null(col(name).cast("float")).alias(name)


def _savings_columns(bytes_before: Column, bytes_after: Column) -> list[Column]:
    bytes_saved = bytes_before - bytes_after
    return [
        bytes_to_mb(bytes_before).alias("current_mb"),
        bytes_to_mb(bytes_after).alias("estimated_mb"),
        bytes_to_mb(bytes_saved).alias("savings_mb"),
        zeroifnull(divide_or_null(100 * bytes_saved, bytes_before)).alias(
            "savings_percent"
        ),
    ]


def plan_savings(plan_df: DataFrame) -> DataFrame:
    """Summarize a plan as one row of ``current_mb``, ``estimated_mb``, ``savings_mb`` and ``savings_percent``."""
    return plan_df.agg(*_savings_columns(F.sum("bytes_before"), F.sum("bytes_after")))


def compare_settings(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the estimated savings on ``df`` to each row of ``candidates``, profiling ``df`` only once.

    ``candidates`` has a column for every field of :class:`NarrowingConfig`; nulls fall back to the default.
    """
    defaults = asdict(NarrowingConfig())
    config_struct = struct(
        *[
            coalesce(name, lit(default)).alias(name)
            for name, default in defaults.items()
        ]
    )
    configs_df = candidates.withColumn("_settings", config_struct)
    max_threshold = (
        configs_df.filter("_settings.convert_objects")
        .agg(F.max("_settings.category_threshold"))
        .first()[0]
    )

    profiles = (
        profile(df, max_threshold or 0)
        .drop("dictionary")
        .toArrow()
        .to_struct_array()
        .combine_chunks()
    )
    profiled_df = configs_df.withColumn(
        "_columns", literal_array(df.sparkSession, profiles)
    )
    zero = lit(0).cast("bigint")
    bytes_before = aggregate(
        "_columns", zero, lambda acc, stats: acc + stats["size_bytes"]
    )
    bytes_after = aggregate(
        "_columns",
        zero,
        lambda acc, stats: acc
        + _plan_column_narrowing(stats, F.col("_settings"))["bytes_after"],
    )
    sizes_df = profiled_df.withColumns({"_before": bytes_before, "_after": bytes_after})
    return sizes_df.select(
        *map(quoted, candidates.columns),
        *_savings_columns(F.col("_before"), F.col("_after"))
    )
