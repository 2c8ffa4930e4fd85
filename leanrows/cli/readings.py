"""Commands for generating, validating and processing readings, and for comparing pipeline runs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from leanrows.cli.command import (
    PARQUET_INPUT_OPTIONS,
    Command,
    build_output_option,
    read_parquet,
)
from leanrows.operators.models import FlagModel
from leanrows.operators.run_history import BASELINE
from leanrows.plans import comparison, quality
from leanrows.plans.conversion import write_compact
from leanrows.plans.feature_run import (
    STAGE_BY_OUTPUT,
    RunStopped,
    generated_readings,
    run_features,
)
from leanrows.plans.features import COMPACT, PRESETS, WIDE
from leanrows.readings import FLAG_FEATURES
from leanrows.settings import load_settings
from leanrows.sources.parquet import write_parquet


def run(spark: SparkSession, args: Namespace) -> None:
    """Enrich, summarize and filter readings."""
    settings = load_settings(
        args.config,
        preset=args.preset,
        input_path=args.input,
        output_dir=args.output,
        n_rows=args.rows,
        seed=args.seed,
    )
    try:
        result = run_features(spark, settings, args.resume, args.stop_after)
    except RunStopped as exc:
        print(exc)
        return
    stage_timings = ", ".join(
        f"{stage} {seconds:.2f} s" for stage, seconds in result.timing.items()
    )
    print(
        f"{result.row_count:,} enriched rows, {result.size_mb:,.1f} MB, in {settings.output_dir} ({stage_timings})"
    )


def generate(spark: SparkSession, args: Namespace) -> None:
    """Write reproducible synthetic readings in a preset's schema."""
    settings = load_settings(
        args.config, preset=args.preset, n_rows=args.rows, seed=args.seed
    )
    output_df = write_parquet(generated_readings(spark, settings).table(), args.output)
    print(f"{output_df.count():,} readings stored in {args.output}")


def validate(spark: SparkSession, args: Namespace) -> None:
    """Count missing and invalid values in wide readings."""
    quality.validate(WIDE.conform(read_parquet(spark, args.input))).show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Convert wide readings to the compact schema, quarantining rows that do not fit."""
    valid_df, rejected_df = write_compact(read_parquet(spark, args.input), args.output)
    print(
        f"{valid_df.count():,} readings stored in {args.output}, {rejected_df.count():,} set aside"
    )


def flags(spark: SparkSession, args: Namespace) -> None:
    """Impute missing flags in compact readings with the model's prediction."""
    readings_df = COMPACT.conform(read_parquet(spark, args.input))
    if args.learn:
        FlagModel.fit(readings_df, FLAG_FEATURES, "is_flagged").save(spark, args.model)
    output_df = write_parquet(
        FlagModel.load(spark, args.model).fill(readings_df, "is_flagged"), args.output
    )
    print(f"{output_df.count():,} readings stored in {args.output}")


def benchmark(spark: SparkSession, args: Namespace) -> None:
    """Run all presets on generated readings and compare them."""
    settings = load_settings(args.config, benchmark_dir=args.output)
    n_rows = (
        getattr(settings, f"n_rows_{args.size}") if args.rows is None else args.rows
    )
    comparison.benchmark(spark, settings, n_rows).show()


def compare(spark: SparkSession, args: Namespace) -> None:
    """Compare the latest run of every variant in a run log."""
    settings = load_settings(args.config, output_dir=args.output)
    comparison.save_comparison(
        read_parquet(spark, args.input), settings, args.baseline
    ).show()


_GENERATE_OPTIONS = {
    "preset": {"nargs": "?", "choices": PRESETS},
    "--rows": {"type": int, "help": "how many readings to generate"},
    "--seed": {"type": int, "help": "the same seed gives the same readings"},
}
_RUN_OPTIONS = {
    "--input": {"help": "Parquet readings; without it, readings are generated"},
    "--resume": {
        "action": "store_true",
        "help": "keep the outputs that a stopped run completed",
    },
    "--stop-after": {
        "choices": STAGE_BY_OUTPUT,
        "help": "stop once this output is complete",
    },
}
_MODEL_OPTIONS = {
    "--model": {"required": True, "help": "the JSON file of the model"},
    "--learn": {
        "action": "store_true",
        "help": "first fit the model to the input and store it",
    },
}
_SIZE_OPTIONS = {
    "--size": {"choices": ("small", "medium", "large"), "default": "small"},
    "--rows": {"type": int, "help": "a row count in place of a configured size"},
}
_BASELINE_OPTIONS = {
    "--baseline": {
        "default": BASELINE,
        "help": "the variant that the others are measured against",
    }
}

COMMANDS = [
    Command(
        run,
        _GENERATE_OPTIONS
        | _RUN_OPTIONS
        | build_output_option("the three tables", required=False),
    ),
    Command(generate, _GENERATE_OPTIONS | build_output_option("the Parquet table")),
    Command(validate, PARQUET_INPUT_OPTIONS),
    Command(
        compact,
        PARQUET_INPUT_OPTIONS
        | build_output_option("the compact and the rejected readings"),
    ),
    Command(
        flags,
        PARQUET_INPUT_OPTIONS
        | _MODEL_OPTIONS
        | build_output_option("the scored readings"),
    ),
    Command(
        benchmark,
        _SIZE_OPTIONS
        | build_output_option("tables, results and report", required=False),
    ),
    Command(
        compare,
        PARQUET_INPUT_OPTIONS
        | _BASELINE_OPTIONS
        | build_output_option("results and report", required=False),
    ),
]
