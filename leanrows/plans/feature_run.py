"""Feature pipeline: load or generate readings, then enrich, aggregate and filter them.

The output directory contains::

    enriched/       all readings with their features
    summary/        one row per category, aggregated over all readings
    filtered/       enriched readings that match the selection predicate
    progress.json   checkpoint of completed outputs, used to resume
    report.json     size of the enriched table and stage timings in seconds

A single aggregation of the input provides the group means, the summary and the filter's mean threshold. Size metrics
are observed while writing the enriched table, and the filter reads that table back, so features are computed once.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from leanrows.functions.sizes import BYTES_PER_MB
from leanrows.operators.profiling import table_bytes
from leanrows.operators.run_history import TOTAL
from leanrows.plans.features import PARTITIONED, Preset, Totals, is_selected, get_preset
from leanrows.plans.stopwatch import timed
from leanrows.settings import Settings
from leanrows.sources import files
from leanrows.sources.parquet import write_parquet
from leanrows.sources.synthetic import GeneratedReadings

# Outputs in write order, mapped to their stage names in the timing report.
STAGE_BY_OUTPUT = {
    "enriched": "transform",
    "summary": "aggregate",
    "filtered": "filter",
}


class RunStopped(Exception):
    """Raised when a run stops early because of ``stop_after``. The run can be resumed."""


@dataclass(frozen=True)
class RunResult:
    """The three output tables, the enriched table's size, and per-stage and ``total`` timings in seconds."""

    enriched: DataFrame
    summary: DataFrame
    filtered: DataFrame
    row_count: int
    size_mb: float
    timing: dict[str, float]


def run_features(
    spark: SparkSession,
    settings: Settings = Settings(),
    resume: bool = False,
    stop_after: str | None = None,
) -> RunResult:
    """Run the feature pipeline configured by ``settings``, overwriting existing outputs.

    :param resume: reuse outputs completed by a previous run with the same settings and input.
    :param stop_after: raise :class:`RunStopped` once this output is complete.
    """
    preset, timing = get_preset(settings.preset), {}
    with timed(timing, "load"):
        readings, enrich = _load_validated_input(spark, preset, settings)
        progress = Progress.begin(spark, settings, resume)
    get_totals = cache(partial(Totals.of, readings))
    observation = None if "enriched" in progress.complete else Observation()

    def enrich_and_observe() -> DataFrame:
        df = enrich(totals=get_totals())
        return df.observe(observation, *_size_aggregates(df))

    def run_stage(output: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        output_path = f"{settings.output_dir}/{output}"
        stage = STAGE_BY_OUTPUT[output]
        if output in progress.complete:
            output_df, timing[stage] = (
                spark.read.parquet(output_path),
                progress.complete[output],
            )
        else:
            with timed(timing, stage):
                output_df = write_parquet(build_df(), output_path)
            progress.record(output, timing[stage])
        if output == stop_after:
            raise RunStopped(f"stopped after writing {output_path}")
        return output_df

    enriched_df = run_stage("enriched", enrich_and_observe)
    summary_df = run_stage("summary", lambda: preset.summarize(get_totals()))
    filtered_df = run_stage(
        "filtered",
        lambda: enriched_df.filter(
            is_selected(enriched_df, get_totals().signal_mean())
        ),
    )
    with timed(timing, "measure"):
        row_count, size_bytes = (
            observation.get.values()
            if observation
            else enriched_df.agg(*_size_aggregates(enriched_df)).first()
        )
    size_mb, timing[TOTAL] = size_bytes / BYTES_PER_MB, sum(timing.values())

    report = {
        "preset": preset.name,
        "n_rows": row_count,
        "size_mb": size_mb,
        "timing": timing,
    }
    files.write_json(spark, f"{settings.output_dir}/report.json", report)
    return RunResult(enriched_df, summary_df, filtered_df, row_count, size_mb, timing)


def _size_aggregates(rows: DataFrame) -> list[Column]:
    return [count("*").alias("row_count"), table_bytes(rows.schema).alias("size_bytes")]


def generated_readings(spark: SparkSession, settings: Settings) -> GeneratedReadings:
    """Return the synthetic readings used when no input path is configured."""
    preset = get_preset(settings.preset)
    n_partitions = settings.n_partitions if preset is PARTITIONED else None
    return GeneratedReadings(
        spark, preset.types, settings.n_rows, settings.seed, n_partitions
    )


def _load_validated_input(
    spark: SparkSession, preset: Preset, settings: Settings
) -> tuple[DataFrame, Callable]:
    """Return the readings and their enrichment function, failing fast on invalid input."""
    if not settings.input_path:
        generated = generated_readings(spark, settings)
        return generated.table(), partial(
            preset.enrich_generated, generated, settings.window
        )

    files.require_input(spark, settings.input_path)
    for output in STAGE_BY_OUTPUT:
        files.require_inputs_outside_output(
            spark, [settings.input_path], f"{settings.output_dir}/{output}"
        )
    readings = preset.conform(spark.read.parquet(settings.input_path))
    min_ranges = settings.n_partitions if preset is PARTITIONED else 1
    return readings, partial(preset.enrich, readings, settings.window, min_ranges)


@dataclass
class Progress:
    """Checkpoint of a run's completed outputs and their durations in seconds.

    An output is recorded only after Spark has committed it, and a fresh run resets the checkpoint before
    writing any output, so partial or stale outputs are never listed.
    """

    spark: SparkSession
    path: str
    run: dict[str, object]
    complete: dict[str, float]

    @classmethod
    def begin(cls, spark: SparkSession, settings: Settings, resume: bool) -> "Progress":
        """Write a new checkpoint. If ``resume`` is set, keep outputs completed under the same run fingerprint."""
        progress = cls(
            spark,
            f"{settings.output_dir}/progress.json",
            _build_run_fingerprint(spark, settings),
            {},
        )
        saved_timings = progress._recorded() if resume else {}
        for output in STAGE_BY_OUTPUT:
            if output in saved_timings and files.is_complete(
                spark, f"{settings.output_dir}/{output}"
            ):
                progress.complete[output] = saved_timings[output]
        progress._save()
        return progress

    def record(self, output: str, seconds: float) -> None:
        """Mark a committed output as complete."""
        self.complete[output] = seconds
        self._save()

    def _save(self) -> None:
        files.write_json(
            self.spark, self.path, {"run": self.run, "complete": self.complete}
        )

    def _recorded(self) -> dict[str, float]:
        try:
            checkpoint = files.read_json(self.spark, self.path)
        except (FileNotFoundError, json.JSONDecodeError):
            return {}
        return checkpoint["complete"] if checkpoint["run"] == self.run else {}


def _build_run_fingerprint(
    spark: SparkSession, settings: Settings
) -> dict[str, object]:
    """Fingerprint everything that determines the outputs. Input files are hashed by name, size and modification time."""
    if not settings.input_path:
        source = {"n_rows": settings.n_rows, "seed": settings.seed}
    else:
        files_df = files.list_data_files(spark, settings.input_path)
        source = {
            "input_files": files_df.agg(bit_xor(xxhash64(*files_df.columns))).first()[0]
        }
    return {"preset": settings.preset, "window": settings.window, **source}
