"""A Parquet table that supports upserts by key, for jobs that maintain a result incrementally.

Each file holds one key range, and a numbered manifest lists the files of each version. A read is a plain scan of
those files. An upsert rewrites only the files whose ranges contain its keys, and commits by renaming its manifest
into place, so an interrupted write leaves the table unchanged. Concurrent writers are not supported.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    collect_set,
    concat,
    count,
    get,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from leanrows.functions.columns import col, quoted
from leanrows.limits import RETAINED_VERSIONS, ROWS_PER_RANGE
from leanrows.operators.aggregates import get_latest_per_key
from leanrows.operators.ranges import BUCKET_COL, Boundaries, sort_key
from leanrows.sources import files
from leanrows.sources.literals import literal_array, literal_table
from leanrows.sources.parquet import write_parquet
from leanrows.sources.workspace import stage

# Adjacent files are rewritten together as a run, identified by the manifest index of its first file.
_RUN = "_run"
_IS_STORED = "_is_stored"

# Rows that would fit in one file are still split across a few tasks, subject to this minimum row count per file.
_SMALL_TASK_COUNT = 8
_SMALL_FILE_ROWS = 20_000


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version: ``file``, ``first_key`` and ``rows`` for each data file, in key order."""

    schema: StructType
    entries: pa.Table

    def to_bytes(self) -> bytes:
        sink = pa.BufferOutputStream()
        entries = self.entries.replace_schema_metadata({"schema": self.schema.json()})
        with pa.ipc.new_file(sink, entries.schema) as writer:
            writer.write_table(entries)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, content: bytes) -> "_Manifest":
        entries = pa.ipc.open_file(content).read_all()
        return cls(
            StructType.fromJson(json.loads(entries.schema.metadata[b"schema"])), entries
        )

    @property
    def sizes(self) -> np.ndarray:
        return self.entries["rows"].to_numpy()


class KeyedTable:
    """A table at ``path`` whose ``keys`` are unique and non-null.

    A file holds at most about ``spark.leanrows.rowsPerRange`` rows, which bounds the rows rewritten per changed key.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        """Return whether at least one version has been committed."""
        return files.exists(self.spark, self._manifest_path(1))

    def version(self) -> int:
        """Return the number of committed versions, using binary search to avoid listing a long history."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def live_files(self) -> list[str]:
        """Return the current version's data files in key order. All other data files are historical."""
        return [
            f"{self.path}/{name}"
            for name in self._manifest().entries["file"].to_pylist()
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.sizes > 0)

    def read_near(self, rows: DataFrame, reach: int = 0) -> DataFrame:
        """Read the files whose ranges contain the keys of ``rows``, plus any within ``reach`` rows on either side."""
        return self.read_near_with_count(rows, reach)[0]

    def read_near_with_count(
        self, rows: DataFrame, reach: int = 0
    ) -> tuple[DataFrame, int]:
        """Like :meth:`read_near`, but also return the total row count of those files and ``rows`` (no extra scan)."""
        manifest = self._manifest()
        counts = self._count_by_file(manifest, rows)
        ends = manifest.sizes.cumsum()
        starts = ends - manifest.sizes
        is_matched = counts[: len(ends)] > 0
        intervals_started = np.searchsorted(
            starts[is_matched] - reach, ends, side="left"
        )
        file_mask = intervals_started > np.searchsorted(
            ends[is_matched] + reach, starts, side="right"
        )
        return self._scan(manifest, file_mask), int(
            manifest.sizes[file_mask].sum() + counts.sum()
        )

    def replace(self, rows: DataFrame, in_ranges: bool = False) -> None:
        """Overwrite the table with ``rows``. The input is evaluated more than once.

        :param in_ranges: the input is already range-partitioned and sorted by key, so it is written as is.
        """
        output_df = rows.withColumn(_RUN, lit(0))
        if not in_ranges:
            output_df = self._in_ranges(output_df, rows.count()).sortWithinPartitions(
                *map(col, self.keys)
            )
        self._commit(_Manifest(rows.schema, self._write(output_df).drop_columns(_RUN)))

    def upsert(
        self,
        rows: DataFrame,
        recall: Mapping[str, Callable[[Column], Column]] | None = None,
    ) -> None:
        """Insert ``rows`` (one per key), replacing stored rows with matching keys. The input is evaluated once.

        :param recall: columns to add, each derived from its value in the replaced row, which is null for a new key.
        """
        recall = recall or {}
        rows = rows.withColumns(
            {name: derive(lit(None)) for name, derive in recall.items()}
        )
        manifest = self._manifest() if self.exists() else None
        if manifest is None or not len(manifest.entries):
            self.replace(stage(rows))
            return
        changes, change_count, affected_indices = self._stage_changes(manifest, rows)
        if not change_count:
            return

        file_indices = np.arange(len(manifest.entries))
        is_affected = np.isin(file_indices, affected_indices)
        stored = self._scan(manifest, is_affected).withColumn(_IS_STORED, lit(True))
        unioned = self._boundaries(manifest).with_cell(
            stored.unionByName(changes.withColumn(_IS_STORED, lit(False)))
        )
        run_ids = literal_array(
            self.spark,
            pa.array(np.maximum.accumulate(np.where(is_affected, 0, file_indices + 1))),
        )
        with_run_id = unioned.select(
            *map(quoted, stored.columns), get(run_ids, BUCKET_COL).alias(_RUN)
        )
        dedup_window = Window.partitionBy(_RUN, *map(col, self.keys)).orderBy(
            _IS_STORED
        )
        ranked = self._in_ranges(
            with_run_id, int(manifest.sizes[is_affected].sum()) + change_count
        )
        derived_cols = {
            name: when(F.col(_IS_STORED), col(name)).otherwise(
                derive(lead(col(name)).over(dedup_window))
            )
            for name, derive in recall.items()
        }
        ranked = ranked.withColumns(
            {"_age": row_number().over(dedup_window), **derived_cols}
        )
        new_entries = self._write(ranked.filter("_age = 1").drop("_age", _IS_STORED))

        entries = pa.concat_tables(
            [manifest.entries.filter(~is_affected), new_entries.drop_columns(_RUN)]
        )
        sort_order = np.argsort(
            np.append(file_indices[~is_affected], new_entries[_RUN]), kind="stable"
        )
        self._commit(_Manifest(manifest.schema, entries.take(sort_order)))

    def newer_versions(
        self, rows: DataFrame, version: Sequence[str], versioned: Column | None = None
    ) -> DataFrame:
        """Return the latest of ``rows`` per key, if newer than any stored row. A null stored version sorts oldest.

        :param versioned: a predicate that holds for every stored row with a version, letting the scan skip the rest.
        """
        row_version = struct(*map(quoted, version))
        stored = (
            self.read_near(rows)
            if versioned is None
            else self._possible_rivals(rows, version, versioned)
        )
        stored_versions = stored.select(
            *map(quoted, self.keys), row_version.alias("_stored")
        )
        joined = get_latest_per_key(rows, self.keys, version).join(
            stored_versions, self.keys, "left"
        )
        is_newer = F.col("_stored").isNull() | (row_version > F.col("_stored"))
        return joined.filter(is_newer).select(*map(quoted, rows.columns))

    def vacuum(self, kept_versions: int = 1) -> None:
        """Delete directories written by this instance that none of the last ``kept_versions`` versions references.

        DataFrames that read an older version may fail afterwards. Data from other writers is never deleted.
        """
        latest_version = self.version()
        if latest_version <= kept_versions:
            return
        retained = [
            self._manifest(latest_version - offset)
            for offset in range(max(1, kept_versions))
        ]
        referenced = {
            name.partition("/")[0]
            for manifest in retained
            for name in manifest.entries["file"].to_pylist()
        }
        for folder in self._own_folders - referenced:
            files.remove_temp_folder(self.spark, f"{self.path}/{folder}")
        self._own_folders &= referenced

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.arrow"

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = version or self.version()
        if not version:
            raise FileNotFoundError(f"no complete table in {self.path}")
        return _Manifest.from_bytes(
            files.read_bytes(self.spark, self._manifest_path(version))
        )

    def _commit(self, manifest: _Manifest) -> None:
        path = self._manifest_path(self.version() + 1)
        files.write_bytes(self.spark, f"{path}.pending", manifest.to_bytes())
        files.move(self.spark, f"{path}.pending", path)
        self.vacuum(RETAINED_VERSIONS.of(self.spark))

    def _scan(self, manifest: _Manifest, file_mask: np.ndarray) -> DataFrame:
        paths = [
            f"{self.path}/{name}"
            for name in manifest.entries["file"].filter(file_mask).to_pylist()
        ]
        if not paths:
            return literal_table(self.spark, [], manifest.schema)
        return self.spark.read.schema(manifest.schema).parquet(*paths)

    def _boundaries(self, manifest: _Manifest) -> Boundaries:
        return Boundaries(
            self.spark, self.keys, manifest.entries["first_key"][1:].combine_chunks()
        )

    def _count_by_file(self, manifest: _Manifest, rows: DataFrame) -> np.ndarray:
        return self._boundaries(manifest).count_cells(rows)

    def _possible_rivals(
        self, rows: DataFrame, version: Sequence[str], versioned: Column
    ) -> DataFrame:
        """Read stored rows that could be as new as ``rows``, filtered by ``versioned`` if all inputs have a version."""
        has_version = reduce(or_, [col(name).isNotNull() for name in version])
        metrics = Observation()
        stored = self.read_near(
            rows.observe(metrics, bool_and(has_version).alias("all_versioned"))
        )
        # An empty input matches no files, and Spark drops its observation in that case.
        return (
            stored.filter(versioned)
            if stored.inputFiles() and metrics.get["all_versioned"]
            else stored
        )

    def _stage_changes(
        self, manifest: _Manifest, rows: DataFrame
    ) -> tuple[DataFrame, int, list[int]]:
        """Stage ``rows``, collecting the row count and the manifest indices of the affected files in the same pass."""
        metrics = Observation()
        bucketed = self._boundaries(manifest).with_cell(rows)
        observed = bucketed.observe(
            metrics, count("*").alias("rows"), collect_set(BUCKET_COL).alias("places")
        )
        staged = stage(observed.select(*map(quoted, rows.columns)))
        return staged, metrics.get["rows"], metrics.get["places"]

    def _in_ranges(self, rows: DataFrame, row_count: int) -> DataFrame:
        min_partitions = math.ceil(row_count / ROWS_PER_RANGE.of(self.spark))
        n_partitions = max(
            1, min_partitions, min(_SMALL_TASK_COUNT, row_count // _SMALL_FILE_ROWS)
        )
        return rows.repartitionByRange(n_partitions, _RUN, *map(col, self.keys))

    def _write(self, rows: DataFrame) -> pa.Table:
        """Write ``rows`` partitioned by run, and return the new files' manifest entries and run ids in key order."""
        folder = f"data-{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        written = write_parquet(
            rows, f"{self.path}/{folder}", partition_by=[_RUN], replace=False
        )
        relative_path = concat(
            lit(f"{folder}/{_RUN}="), _RUN, lit("/"), "_metadata.file_name"
        ).alias("file")
        first_key = F.min(sort_key(self.keys)).alias("first_key")
        file_stats = written.groupBy(_RUN, relative_path).agg(
            first_key, count("*").alias("rows")
        )
        return file_stats.coalesce(1).sortWithinPartitions(_RUN, "first_key").toArrow()
