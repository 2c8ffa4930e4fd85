"""Helpers for passing Spark data to NumPy through Arrow, and related array indexing utilities."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit


def encode_utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def iter_values(values: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects, to avoid holding a batch of long texts in memory twice."""
    return (value.as_py() for value in values)


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode an :func:`encode_utf8` column. Invalid UTF-8 bytes become the replacement character."""
    return (text.decode(errors="replace") for text in iter_values(texts))


def iter_byte_chunks(
    texts: pa.Array, chunk_bytes: int = 2_000_000
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a binary array as ``(data, offsets)`` chunks of about ``chunk_bytes``, without splitting any text."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(binary):
        end = min(
            len(binary), int(np.searchsorted(offsets, offsets[start] + chunk_bytes))
        )
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[
            start
        ]
        start = end


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def map_group_batches(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete groups, sorted by the integer column ``key``.

    The caller must keep groups small. Groups are batched because one transfer to Python per group would usually
    cost more than ``func`` itself.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            keys = table[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield func(table.slice(0, last_group_start))
            pending_batches = table.slice(last_group_start).to_batches()
        if pending_batches:
            yield func(pa.Table.from_batches(pending_batches))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(x / 2)) / 2
