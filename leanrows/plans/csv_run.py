"""End-to-end job that scores raw CSV readings and aggregates them by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, struct, when

from leanrows.functions.columns import quoted
from leanrows.functions.missing import finite
from leanrows.functions.parsing import try_parse
from leanrows.functions.statistics import summary_stats
from leanrows.operators.aggregates import group_by_non_null_key
from leanrows.operators.filters import mean_literal
from leanrows.operators.rolling import (
    DEFAULT_WINDOW,
    RollingFeature,
    with_rolling_features,
)
from leanrows.operators.schema import conform
from leanrows.plans.features import is_selected, own_scale
from leanrows.readings import CATEGORY, SIGNAL
from leanrows.sources.csv_reader import CsvFormat, read_csv
from leanrows.sources.files import require_inputs_outside_output
from leanrows.sources.parquet import write_parquet

_REQUIRED_COLUMNS = (SIGNAL, "value_b", CATEGORY, "category_b", "is_flagged")


def score_csv(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    csv_format: CsvFormat = CsvFormat(),
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute rolling z-scores in file order and summarize the selected records by category.

    Selected records are written to ``kept`` and malformed lines to ``rejected``. Unparseable or non-finite
    numeric values are treated as null, but their rows still count toward the window frames.
    """
    selected_path = f"{output_dir}/kept"
    rejected_path = f"{output_dir}/rejected"
    for path in (selected_path, rejected_path):
        require_inputs_outside_output(spark, [input_path], path)
    source = read_csv(spark, input_path, csv_format=csv_format, infer=False)
    conform(source.records, dict.fromkeys(_REQUIRED_COLUMNS, "string"))
    write_parquet(source.rejected, rejected_path)
    readings = source.records.withColumns(
        {
            SIGNAL: finite(try_parse(SIGNAL, "double")),
            "value_b": finite(try_parse("value_b", "double")),
            "is_flagged": try_parse("is_flagged", "boolean"),
        }
    )
    selected_df = write_parquet(
        _score_selected(readings, source.position, window), selected_path
    )

    z_score_stats = summary_stats("z_score")
    return group_by_non_null_key(selected_df, CATEGORY).agg(
        count("*").alias("kept_rows"),
        summary_stats(SIGNAL).mean.alias(f"{SIGNAL}_mean"),
        z_score_stats.mean.alias("z_score_mean"),
        z_score_stats.max.alias("z_score_max"),
    )


def _score_selected(readings: DataFrame, position: str, window: int) -> DataFrame:
    """Score selected rows using windows over all rows. Unselected rows shuffle only their position and signal."""
    payload = when(
        is_selected(readings, mean_literal(readings, SIGNAL)),
        struct(*map(quoted, readings.columns)),
    )
    feature = RollingFeature(SIGNAL, window, mean="rolling_mean", std="rolling_std")
    windowed_df = with_rolling_features(
        readings.select(position, SIGNAL, payload.alias("selected")),
        [position],
        [feature],
    )
    return (
        windowed_df.filter(isnotnull("selected"))
        .select("selected.*", feature.mean, feature.std)
        .withColumns(own_scale())
    )
