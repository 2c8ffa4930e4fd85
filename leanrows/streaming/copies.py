"""Deduplicate redelivered messages in a stream."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each value of ``keys`` over the lifetime of the stream.

    Streaming ``dropDuplicates`` has no partial aggregation before its shuffle, so a heavily redelivered message
    would skew one task. To avoid that, each Arrow batch is first deduplicated map-side.
    Select only the required columns beforehand, since every column passes through Python.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_index", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_index", "min")]
            )
            yield batch.take(first_indices["_index_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
