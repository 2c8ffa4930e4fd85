"""Commands for incremental and streaming updates of materialized results."""

from argparse import Namespace

from pyspark.sql import SparkSession

from leanrows.cli.command import (
    PARQUET_INPUT_OPTIONS,
    Command,
    build_output_option,
    read_parquet,
)
from leanrows.plans.incremental import (
    IncrementalDictionaries,
    IncrementalFeatures,
    IncrementalReadings,
    IncrementalSummary,
)
from leanrows.readings import ROW_ID
from leanrows.settings import load_settings
from leanrows.sources.files import require_input
from leanrows.streaming.feed import DailySummary, LatestReadings, SelectedReadings
from leanrows.streaming.rolling import RollingFeatures
from leanrows.streaming.runs import RunComparison
from leanrows.streaming.sources import stream_parquet
from leanrows.streaming.type_watch import TypeDriftMonitor
from leanrows.streaming.uploads import UploadIngest

_RESULT_CLASSES = {
    "readings": IncrementalReadings,
    "features": IncrementalFeatures,
    "summary": IncrementalSummary,
    "dictionaries": IncrementalDictionaries,
}
_JOB_CLASSES = {
    "uploads": UploadIngest,
    "latest": LatestReadings,
    "selected": SelectedReadings,
    "daily": DailySummary,
    "types": TypeDriftMonitor,
    "rolling": RollingFeatures,
    "runs": RunComparison,
}


def update(spark: SparkSession, args: Namespace) -> None:
    """Materialize a result from wide readings, or update it incrementally from a change feed."""
    if not (args.readings or args.feed):
        raise ValueError(
            "pass --readings to store the result, --feed to update it, or both"
        )
    result_cls = _RESULT_CLASSES[args.result]
    result = result_cls(
        spark, args.output, **_build_constructor_kwargs(result_cls, spark, args)
    )
    if args.readings:
        result.store(read_parquet(spark, args.readings))
    if args.feed:
        require_input(spark, args.output)
        result.update(read_parquet(spark, args.feed))
    print(f"{args.output} is up to date")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a directory of incoming Parquet files."""
    require_input(spark, args.input)
    job_cls = _JOB_CLASSES[args.job]
    job = job_cls(spark, args.output, **_build_constructor_kwargs(job_cls, spark, args))
    job.start(
        stream_parquet(spark, args.input, state_partitions=args.state_partitions),
        args.every,
    ).awaitTermination()
    print(f"{args.output} is up to date")


def _build_constructor_kwargs(
    target_cls: type, spark: SparkSession, args: Namespace
) -> dict[str, object]:
    """Build the keyword arguments a result or job class needs besides the session and output directory."""
    settings, kwargs = load_settings(args.config), {}
    if target_cls in (IncrementalFeatures, RollingFeatures):
        kwargs["window"] = settings.window
    if target_cls is TypeDriftMonitor:
        kwargs["threshold"] = settings.narrowing.category_threshold
    if target_cls in (SelectedReadings, TypeDriftMonitor):
        if not args.readings:
            raise ValueError(f"the {args.job} job needs --readings")
        kwargs["stored"] = read_parquet(spark, args.readings).drop(ROW_ID)
    return kwargs


_UPDATE_OPTIONS = {
    "result": {"choices": _RESULT_CLASSES},
    "--readings": {"help": "store the result anew from these wide readings"},
    "--feed": {"help": "apply these new and corrected readings"},
}
_STREAM_OPTIONS = {
    "job": {"choices": _JOB_CLASSES},
    "--readings": {
        "help": "the stored wide readings that selected and types compare with"
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '1 minute'; by default catch up and stop",
    },
    "--state-partitions": {
        "type": int,
        "metavar": "N",
        "help": "stores for the job's state; fixed at its first start",
    },
}

COMMANDS = [
    Command(update, _UPDATE_OPTIONS | build_output_option("the result")),
    Command(
        stream,
        _STREAM_OPTIONS
        | PARQUET_INPUT_OPTIONS
        | build_output_option("the job's checkpoint and tables"),
    ),
]
