"""Fold assignment and size-limited sampling for models that are fitted on the driver and shipped to every task."""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from leanrows.llm.arrays import iter_values, encode_utf8
from leanrows.sources.literals import literal_table
from leanrows.sources.workspace import stage

_MAX_CLASSES = 1_000
_SKETCH_SIZE = 16


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size of a training sample."""

    rows: int = 6_000
    text_bytes: int = 24_000_000


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deterministic_uniform(seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on ``doc_id`` and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int
) -> list[tuple[str, Hashable]]:
    """Collect a stratified sample of full texts and labels, in a random order independent of input partitioning.

    ``labels`` has ``doc_id`` and ``label``. Each class gets an equal share of the limit, capped at the class size.
    Null labels and labels with no matching document are skipped, and null text is treated as empty. Duplicate ids
    are reduced to one example with the maximum label and minimum text. Near-duplicates with the same label are
    deduplicated so that they do not dominate the sample.
    """
    valid_labels = labels.filter("label IS NOT NULL").join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    class_counts = dict(
        valid_labels.groupBy("label").count().limit(_MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > _MAX_CLASSES:
        raise ValueError(f"cannot learn more than {_MAX_CLASSES} classes")

    schema = (
        f"label {valid_labels.schema['label'].dataType.simpleString()}, rate double"
    )
    rates = broadcast(
        literal_table(
            docs.sparkSession,
            _compute_sampling_rates(class_counts, limits.rows).items(),
            schema,
        )
    )
    prioritized = valid_labels.join(rates, "label").withColumn(
        "turn", deterministic_uniform(seed) / col("rate")
    )
    sampled_labels = (
        prioritized.filter("turn < 1").orderBy("turn", "doc_id").limit(limits.rows)
    )

    texts = docs.select("doc_id", encode_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    grouped_by_id = texts.filter(length("text") <= limits.text_bytes).groupBy(
        "turn", "doc_id", "label"
    )
    sample = _take_within_byte_limit(
        stage(grouped_by_id.agg(F.min("text").alias("text"))), limits.text_bytes
    )
    return _drop_near_duplicate_examples(
        zip(iter_values(sample["text"]), iter_values(sample["label"]))
    )


def _take_within_byte_limit(texts: DataFrame, max_bytes: int) -> pa.Table:
    """Collect rows in ``turn`` order up to ``max_bytes``. The single-partition window sees lengths, not texts."""
    lengths = texts.select("turn", "doc_id", length("text").alias("length"))
    running_totals = lengths.select(
        "doc_id", F.sum("length").over(Window.orderBy("turn", "doc_id")).alias("so_far")
    )
    within_limit = texts.join(
        broadcast(running_totals.filter(col("so_far") <= max_bytes)), "doc_id", "semi"
    )
    return within_limit.toArrow().sort_by(
        [("turn", "ascending"), ("doc_id", "ascending")]
    )


def _compute_sampling_rates(
    class_counts: Mapping[Hashable, int], row_budget: float
) -> dict[Hashable, float]:
    rates = {}
    for label in sorted(class_counts, key=class_counts.get):
        quota = min(class_counts[label], row_budget / (len(class_counts) - len(rates)))
        rates[label], row_budget = quota / class_counts[label], row_budget - quota
    return rates


def _drop_near_duplicate_examples(examples) -> list[tuple[str, Hashable]]:
    """Drop an example if most shingle hashes in its bottom-k sketch were already seen with the same label."""
    unique_examples, seen = [], set()
    for text, label in examples:
        words = text.split()
        shingles = map(
            b" ".join, zip(words, words[1:], words[2:], words[3:], words[4:])
        )
        min_hashes = np.unique(
            np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64)
        )[:_SKETCH_SIZE]
        sketch = {(label, value) for value in min_hashes.tolist()}
        if 2 * len(sketch & seen) <= len(sketch):
            unique_examples.append((text.decode(errors="replace"), label))
            seen |= sketch
    return unique_examples
