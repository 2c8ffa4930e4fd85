"""Incrementally update stored readings, features, summaries and dictionaries from a change feed.

Each feed row is a complete version of one reading. The latest version is kept regardless of out-of-order
or duplicate delivery, so every update is idempotent and safe to retry after an interruption.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, struct, var_pop, when

from leanrows.functions.missing import measure
from leanrows.functions.statistics import Statistics
from leanrows.operators.aggregates import get_latest_per_key
from leanrows.operators.categories import (
    build_dictionaries,
    build_new_dictionary_entries,
)
from leanrows.operators.lookup import Lookup
from leanrows.operators.rolling import DEFAULT_WINDOW
from leanrows.operators.schema import replace_nan_with_null
from leanrows.plans.features import with_signal_window_features
from leanrows.readings import (
    CATEGORY,
    FEED_VERSION_COLUMNS,
    CATEGORY_VALUES,
    ROW_ID,
    SIGNAL,
    SUMMARY_MEASURES,
    WIDE_TYPES,
)
from leanrows.sources.keyed_table import KeyedTable
from leanrows.sources.workspace import materialize, stage


def _to_initial_versions(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert readings to the :func:`_select_feed_versions` schema, with null versions that precede any message."""
    null_version = {
        "sent_at": lit(None).cast("timestamp_ntz"),
        "delivery_id": lit(None).cast("bigint"),
    }
    return replace_nan_with_null(readings.select(ROW_ID, *columns)).withColumns(
        null_version
    )


def _select_feed_versions(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return replace_nan_with_null(feed.select(ROW_ID, *columns, *FEED_VERSION_COLUMNS))


def _upsert_outcome(earlier: Column) -> Column:
    """Derive an upserted row's outcome from its ``earlier`` outcome. Rows with a null ID always count as inserts."""
    return when(col(ROW_ID).isNotNull() & (earlier != "inserted"), "updated").otherwise(
        "inserted"
    )


class IncrementalTable(ABC):
    """A stored table built from an initial load of readings, then updated incrementally from their change feed."""

    @abstractmethod
    def store(self, readings: DataFrame) -> None:
        """Run a full refresh from ``readings``, overwriting any existing data."""

    @abstractmethod
    def update(self, feed: DataFrame) -> None:
        """Apply ``feed`` to the stored table. Replaying previously processed messages has no effect."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current state of the table."""


class IncrementalReadings(IncrementalTable):
    """The latest version of each reading. An upsert reads and rewrites only the files covering the incoming IDs."""

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = tuple(WIDE_TYPES)
    ):
        self._table = KeyedTable(spark, path, [ROW_ID])
        self._columns = columns

    def store(self, readings: DataFrame) -> None:
        self._table.replace(
            _to_initial_versions(readings, self._columns).withColumn(
                "outcome", lit("kept")
            )
        )

    def update(self, feed: DataFrame) -> None:
        versions_df = _select_feed_versions(feed, self._columns)
        if self._table.exists():
            # Spark can skip Parquet row groups by ``outcome``, but not by a timestamp_ntz column such as ``sent_at``.
            updates_df = self._table.newer_versions(
                versions_df, FEED_VERSION_COLUMNS, versioned=col("outcome") != "kept"
            )
        else:
            updates_df = get_latest_per_key(versions_df, [ROW_ID], FEED_VERSION_COLUMNS)
        self._table.upsert(updates_df, recall={"outcome": _upsert_outcome})

    def read(self) -> DataFrame:
        """Return the readings with the ``sent_at`` and ``delivery_id`` of their latest message, if any.

        ``outcome`` is the net effect of all feeds applied so far: ``kept``, ``updated`` or ``inserted``.
        """
        return self._table.read()

    def read_near(self, keys_df: DataFrame, reach: int) -> DataFrame:
        """Return all readings within ``reach`` rows of the IDs in ``keys_df``. May include additional rows."""
        return self._table.read_near(keys_df, reach)


class IncrementalFeatures(IncrementalTable):
    """The signal's rolling and lag features. An update recomputes only rows whose lookback window contains a change."""

    def __init__(self, spark: SparkSession, path: str, window: int = DEFAULT_WINDOW):
        self._table = KeyedTable(spark, path, [ROW_ID])
        self._window = window

    def store(self, readings: DataFrame) -> None:
        self._table.replace(
            with_signal_window_features(
                _to_initial_versions(readings, [SIGNAL]), window=self._window
            ),
            in_ranges=True,
        )

    def update(self, feed: DataFrame) -> None:
        changes = Lookup.compute(
            self._table.newer_versions(
                _select_feed_versions(feed, [SIGNAL]), FEED_VERSION_COLUMNS
            )
        )
        if changes.is_empty:
            return
        changed_ids = changes.rows.select(ROW_ID).hint(
            "broadcast" if changes.fits_broadcast else "merge"
        )
        neighbors_df, max_rows = self._table.read_near_with_count(
            changes.rows, self._window
        )
        unchanged_df = neighbors_df.select(changes.rows.columns).join(
            changed_ids, ROW_ID, "anti"
        )
        changed_df = changes.rows.withColumn("_changed", lit(True))
        merged_df = unchanged_df.withColumn("_changed", lit(False)).unionByName(
            changed_df
        )
        if not changes.fits_broadcast:
            # Stage the result: ordering scans it several times and would otherwise repeat the join's shuffle.
            merged_df = stage(merged_df)
        recomputed_df = with_signal_window_features(
            merged_df,
            window=self._window,
            only_after=col("_changed"),
            expected_rows=max_rows,
        )
        self._table.upsert(recomputed_df.drop("_changed"))

    def read(self) -> DataFrame:
        return self._table.read().drop(*FEED_VERSION_COLUMNS)


class IncrementalSummary(IncrementalTable):
    """Per-category row count, plus the mean, standard deviation, minimum and maximum of three measures.

    A minimum or maximum cannot be retracted when its source row is replaced. The summary is therefore
    merged from partial aggregates per category and block of row IDs, and an update recomputes only
    the blocks affected by the feed.
    """

    def __init__(self, spark: SparkSession, path: str, block_bits: int = 16):
        self._readings = IncrementalReadings(
            spark, f"{path}/readings", (CATEGORY, *SUMMARY_MEASURES)
        )
        self._blocks = KeyedTable(spark, f"{path}/blocks", ["block", CATEGORY])
        self._summary = KeyedTable(spark, f"{path}/summary", [CATEGORY])
        self._block_bits = block_bits
        self._block = shiftright(ROW_ID, block_bits).alias("block")

    def store(self, readings: DataFrame) -> None:
        self._readings.store(readings)
        self._blocks.replace(
            materialize(_compute_partial_aggregates(readings.select("*", self._block)))
        )
        self._summary.replace(
            materialize(_merge_partial_aggregates(self._blocks.read()))
        )

    def update(self, feed: DataFrame) -> None:
        self._readings.update(feed)
        affected_blocks = feed.select(self._block).distinct()
        neighbors_df = self._readings.read_near(feed, reach=1 << self._block_bits)
        affected_rows = neighbors_df.select("*", self._block).join(
            affected_blocks, "block", "semi"
        )
        # Include existing groups so a category with no rows left in a block is reset to an empty partial aggregate.
        existing_groups = (
            self._blocks.read()
            .select("block", CATEGORY)
            .join(affected_blocks, "block", "semi")
        )
        self._blocks.upsert(
            _compute_partial_aggregates(
                affected_rows.unionByName(existing_groups, allowMissingColumns=True)
            )
        )
        self._summary.replace(
            materialize(_merge_partial_aggregates(self._blocks.read()))
        )

    def read(self) -> DataFrame:
        return self._summary.read()


def _compute_partial_aggregates(df: DataFrame) -> DataFrame:
    def aggregate_measure(name: str) -> Column:
        x = measure(name)
        aggregates = {
            "n": count(x),
            "sum": F.sum(x),
            "variance": var_pop(x),
            "min": F.min(x),
            "max": F.max(x),
        }
        return struct(*[expr.alias(field) for field, expr in aggregates.items()]).alias(
            name
        )

    grouped = df.filter(col(CATEGORY).isNotNull()).groupBy("block", CATEGORY)
    return grouped.agg(
        count(ROW_ID).alias("row_count"), *map(aggregate_measure, SUMMARY_MEASURES)
    )


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates by category, adding within-block to between-block variance about the category mean."""
    partials_df = partials_df.filter(col("row_count") > 0)
    means = {
        name: F.expr(f"try_divide(sum({name}.sum), sum({name}.n))")
        for name in SUMMARY_MEASURES
    }
    mean_columns = [mean.alias(f"{name}_centre") for name, mean in means.items()]
    category_means = Lookup.compute(partials_df.groupBy(CATEGORY).agg(*mean_columns))

    statistics = []
    for name, mean in means.items():
        sum_of_squares = f"sum({name}.n * ({name}.variance + pow(try_divide({name}.sum, {name}.n) - {name}_centre, 2)))"
        std = F.expr(f"sqrt(try_divide({sum_of_squares}, sum({name}.n) - 1))")
        statistics += Statistics.settled(
            mean, std, F.min(f"{name}.min"), F.max(f"{name}.max")
        ).named(f"{name}_")
    return (
        category_means.attach_to(partials_df, CATEGORY)
        .groupBy(CATEGORY)
        .agg(F.sum("row_count").alias("row_count"), *statistics)
    )


class IncrementalDictionaries(IncrementalTable):
    """Append-only dictionaries, so existing codes stay stable. ``is_new`` marks entries added after the initial load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = tuple(CATEGORY_VALUES),
    ):
        self._table = KeyedTable(spark, path, ["column_name", "label"])
        self._columns = columns

    def store(self, readings: DataFrame) -> None:
        self._table.replace(
            build_dictionaries(readings, self._columns).withColumn("is_new", lit(False))
        )

    def update(self, feed: DataFrame) -> None:
        self._table.upsert(
            build_new_dictionary_entries(self.read(), feed, self._columns).withColumn(
                "is_new", lit(True)
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()
