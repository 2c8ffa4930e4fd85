"""Reassemble multiline CSV records in files of any size.

A task that starts mid-file cannot know whether it is inside a quoted field. Most lines could appear in the middle of
a record and do not affect the quote state; the remaining lines are called *edges*. A record spans multiple lines only
when one edge opens a quote and the next edge closes it, so an unclosed quote invalidates only its own line.

Lines are processed in blocks. Each block computes its final quote state for both possible initial states, which is
enough to resolve the actual initial state of every block. Continuation lines are then reassigned to the block where
their record starts, and each block is reassembled independently.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    get,
    last,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from leanrows.functions.csv_text import (
    is_valid_record,
    has_unclosed_quote,
    strip_trailing_cr,
)
from leanrows.operators.lookup import Lookup
from leanrows.sources.file_order import FILE, LINE_ID, SPLIT_START, sum_preceding
from leanrows.sources.workspace import stage

_BLOCK_LINES = 250_000


def join_lines(lines: DataFrame, suspects: DataFrame | None = None) -> DataFrame:
    """Merge the LF-delimited ``lines`` from :func:`scan_lines` into one row per record.

    If no line has an unclosed quote, ``lines`` itself is returned without staging or shuffling.

    :param suspects: the only lines that may have an unclosed quote, if known. The initial check skips all other lines.
    """
    text = strip_trailing_cr("line_text")
    has_quote = col("line_text").contains('"')
    quote_prefixed = concat(lit('"'), text)
    if (
        (lines if suspects is None else suspects)
        .filter(has_quote & has_unclosed_quote(text))
        .isEmpty()
    ):
        return lines

    edge_flags = struct(
        has_unclosed_quote(text).alias("opens"),
        is_valid_record(quote_prefixed).alias("closes"),
    )
    metadata_columns = {
        "block": xxhash64(FILE, SPLIT_START, expr(f"{LINE_ID} div {_BLOCK_LINES}")),
        "edge": when(has_quote & ~has_unclosed_quote(quote_prefixed), edge_flags),
    }
    staged_df = stage(lines.withColumns(metadata_columns))
    is_continuation = col(LINE_ID) <= col("last_carried")
    assigned_df = (
        Lookup.compute(_assign_lines_to_blocks(staged_df))
        .attach_to(staged_df, "block")
        .select(
            FILE,
            when(is_continuation, col("opening_start"))
            .otherwise(col("start"))
            .alias(SPLIT_START),
            (col(LINE_ID) - col("first_id") + col("start")).alias(LINE_ID),
            "line_text",
            "edge.*",
        )
    )
    return assigned_df.groupBy(FILE, SPLIT_START).applyInArrow(
        _join_block, lines.schema
    )


def _assign_lines_to_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's ``start`` line offset and which of its lines belong to the block at ``opening_start``."""
    edge = when(
        col("edge").isNotNull(),
        struct(col(LINE_ID).alias("id"), "edge.opens", "edge.closes"),
    )
    block_edges_df = lines.groupBy("block", FILE, SPLIT_START).agg(
        F.min(LINE_ID).alias("first_id"),
        count("*").alias("lines"),
        sort_array(collect_list(edge)).alias("edges"),
    )

    def ends_in_quotes(initial_state: bool) -> Column:
        return aggregate(
            "edges",
            lit(initial_state),
            lambda in_quotes, x: x["opens"] & ~(in_quotes & x["closes"]),
        )

    transitions = {
        "from_closed": ends_in_quotes(False),
        "from_open": ends_in_quotes(True),
        "first_edge": get("edges", 0),
    }
    blocks_df = block_edges_df.withColumns(transitions).drop("edges")

    # Each block either sets the quote state to a constant, preserves it or inverts it.
    forward_window = Window.partitionBy(FILE).orderBy(SPLIT_START, "first_id")
    preceding_window = forward_window.rowsBetween(Window.unboundedPreceding, -1)
    is_inverted = (
        sum_preceding(expr("int(from_closed AND NOT from_open)"), forward_window) % 2
        == 1
    )
    offsets_df = blocks_df.withColumns(
        {"start": sum_preceding("lines", forward_window), "is_turned": is_inverted}
    )
    last_known_state = last(
        expr("if(from_closed = from_open, from_open != is_turned, NULL)"), True
    ).over(preceding_window)
    starts_in_quotes = coalesce(last_known_state, lit(False)) != col("is_turned")
    has_edge = col("first_edge").isNotNull()
    resolved_df = offsets_df.withColumn(
        "finishes_record", when(has_edge, starts_in_quotes & col("first_edge.closes"))
    )

    reverse_window = Window.partitionBy(FILE).orderBy(desc("start"))
    starts_mid_record = last("finishes_record", True).over(reverse_window)
    return resolved_df.select(
        "block",
        "first_id",
        "start",
        F.max(when(has_edge, col("start")))
        .over(preceding_window)
        .alias("opening_start"),
        when(
            starts_mid_record, expr("coalesce(first_edge.id, first_id + lines)")
        ).alias("last_carried"),
    )


def _join_block(block: pa.Table) -> pa.Table:
    """Merge a block of consecutive lines into records. The block must start and end on record boundaries."""
    lines = block.sort_by(LINE_ID)
    edge_indices = np.flatnonzero(lines["opens"].is_valid())
    is_candidate_pair = (
        lines["opens"].drop_null().to_numpy()[:-1]
        & lines["closes"].drop_null().to_numpy()[1:]
    )

    # Some lines, such as a lone quote, can either open or close a record. In a run of these, every second one closes.
    pair_indices = np.arange(len(is_candidate_pair))
    matched_pairs = np.flatnonzero(
        (
            pair_indices
            - np.maximum.accumulate(np.where(is_candidate_pair, -1, pair_indices))
        )
        % 2
    )
    deltas = np.zeros(len(lines) + 1, np.int64)
    (
        deltas[edge_indices[matched_pairs] + 1],
        deltas[edge_indices[matched_pairs + 1] + 1],
    ) = (1, -1)
    record_offsets = np.flatnonzero(deltas.cumsum() == 0)

    records = pa.ListArray.from_arrays(
        record_offsets.astype(np.int32), lines["line_text"].combine_chunks()
    )
    first_lines = lines.select([FILE, SPLIT_START, LINE_ID]).take(record_offsets[:-1])
    record_metadata = first_lines.append_column(
        "line_count", pa.array(np.diff(record_offsets))
    )
    return record_metadata.append_column("line_text", pc.binary_join(records, "\n"))
