"""Sample sources to match target token weights, using only built-in Spark functions.

Documents are grouped into a hierarchy, for example by domain, language and source. A token budget is allocated
top-down by weight. If a node cannot fill its share, the shortfall is redistributed to its siblings first, and only
then to its parent's siblings. Each leaf samples its documents in epochs, with a separate seeded order per epoch,
until it reaches its budget.

The sampling plan is computed from ids and token counts. Applying it takes one lookup per document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from leanrows.functions.columns import ColumnOrName, col
from leanrows.llm.tables import pack_row, unpack_row
from leanrows.operators.lookup import Lookup
from leanrows.sources.workspace import stage


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column whose values define its nodes, and their weights relative to siblings.

    Null and unlisted values get the ``default`` weight. A weight of 0 excludes the node.
    """

    name: str
    column: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError(
                f"the weights of {self.name} must be finite and not negative"
            )

    def weight_of(self, value: Column) -> Column:
        """Return the weight of the node with the given value."""
        weight_cases = [
            when(value == name, float(weight)) for name, weight in self.weights.items()
        ]
        return coalesce(*weight_cases, lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling a weighted mixture from a corpus.

    :param total_tokens: the token budget; defaults to the total token count of the corpus.
    :param max_epochs: the maximum number of times a document can be sampled.
    :param tokens: a column of token counts; defaults to the word count of ``text``.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: int = 2
    tokens: ColumnOrName | None = None
    seed: int = 42

    def __post_init__(self):
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a mixture needs a level, an epoch and a budget that is not negative"
            )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``epoch`` (0-based) and ``n_tokens``.

    Documents are never truncated, so a leaf can exceed its budget by less than the size of its last document. If the
    corpus cannot fill the budget, every document with a positive weight is sampled ``max_epochs`` times. Null is a
    valid node value. Documents with no tokens, such as null and blank texts, are never sampled. Rows in a leaf that
    share an id (including null) each count toward the budget and are sampled together. Empty input returns no rows.
    """
    rows = _with_leaf_paths(docs, mixture)
    token_counts = stage(rows.select("path", "id", "tokens"))
    plan = Lookup.compute(
        _compute_epoch_cutoffs(
            token_counts,
            stage(_compute_leaf_budgets(token_counts, mixture)),
            mixture.seed,
        )
    )
    keyed = rows.withColumn("leaf", to_json("path"))
    with_cutoffs = plan.attach_to(
        keyed, "leaf", keys_like=token_counts.select(to_json("path").alias("leaf"))
    )

    within_cutoff = coalesce(
        _sampling_key(mixture.seed) <= F.col("last_turn"), lit(False)
    )
    num_epochs = F.col("whole_epochs") + within_cutoff.cast("int")
    epochs = when(
        (num_epochs > 0) & (F.col("tokens") > 0), sequence(lit(0), num_epochs - 1)
    )
    sampled = with_cutoffs.withColumn("epoch", explode(epochs))
    return unpack_row(sampled, {"epoch": F.col("epoch"), "n_tokens": F.col("tokens")})


def compute_token_budgets(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Dry-run :func:`sample_mixture`: return each leaf's level values, available tokens (``supply``) and ``budget``."""
    budgets = _compute_leaf_budgets(_with_leaf_paths(docs, mixture), mixture)
    level_cols = [
        F.col("path")[depth].alias(level.name)
        for depth, level in enumerate(mixture.levels)
    ]
    return budgets.select(*level_cols, "supply", "budget")


def _with_leaf_paths(docs: DataFrame, mixture: Mixture) -> DataFrame:
    tokens = (
        regexp_count("text", lit(r"\S+"))
        if mixture.tokens is None
        else col(mixture.tokens)
    )
    path = array(*[col(level.column).cast("string") for level in mixture.levels])
    return pack_row(
        docs,
        path=path,
        id=F.col("doc_id"),
        tokens=greatest(tokens.cast("bigint"), lit(0)),
    )


def _compute_leaf_budgets(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``path``, ``documents``, ``supply`` and ``budget`` for each leaf with tokens and a positive weight."""
    leaf_totals = token_counts.groupBy("path").agg(
        count("*").alias("documents"), F.sum("tokens").alias("supply")
    )
    leaves = stage(leaf_totals.filter("supply > 0"))
    total_budget = (
        F.sum("supply") if mixture.total_tokens is None else lit(mixture.total_tokens)
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("node")).agg(
        total_budget.alias("budget")
    )

    for depth, level in enumerate(mixture.levels):
        leaves = leaves.filter(level.weight_of(F.col("path")[depth]) > 0)
    for depth, level in enumerate(mixture.levels):
        capacity = (F.sum("supply") * mixture.max_epochs).alias("capacity")
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("node")).agg(
            capacity
        )
        weight = level.weight_of(F.col("node")[depth])
        children = nodes.withColumns(
            {"parent": F.slice("node", 1, depth), "weight": weight}
        )
        budgets = _allocate_sibling_budgets(
            children.join(budgets.toDF("parent", "available"), "parent")
        )
    return leaves.join(budgets.toDF("path", "budget"), "path")


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split the ``available`` budget of each ``parent`` by ``weight``, capping each ``node`` at its ``capacity``.

    Siblings saturate in order of capacity-to-weight ratio. A node is saturated if its share of the budget left by
    the preceding nodes reaches its capacity. Unsaturated nodes split the remainder, using cumulative rounding to
    preserve the token total.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "node"
    )
    remaining_weight = F.sum("weight").over(sibling_window) - _exclusive_prefix_sum(
        "weight", saturation_window
    )
    weighted_budget = (
        F.col("available") - _exclusive_prefix_sum("capacity", saturation_window)
    ) * F.col("weight")
    flagged = children.withColumn(
        "is_full", F.col("capacity") * remaining_weight <= weighted_budget
    )

    unsaturated_weight = when(~F.col("is_full"), F.col("weight"))
    remaining_budget = F.col("available") - F.sum(
        F.col("capacity") * F.col("is_full").cast("int")
    ).over(sibling_window)

    def compute_rounded_share(weight: Column) -> Column:
        return F.round(
            remaining_budget * weight / F.sum(unsaturated_weight).over(sibling_window)
        ).cast("bigint")

    preceding_weight = _exclusive_prefix_sum(unsaturated_weight, saturation_window)
    share = least(
        compute_rounded_share(preceding_weight + unsaturated_weight)
        - compute_rounded_share(preceding_weight),
        "capacity",
    )
    return flagged.select(
        "node",
        when(F.col("is_full"), F.col("capacity")).otherwise(share).alias("budget"),
    )


def _exclusive_prefix_sum(value: Column | str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _sampling_key(seed: int) -> Column:
    """Return a document's sort key for the final, partial epoch of its leaf."""
    return struct(xxhash64(lit(seed), "whole_epochs", "id").alias("draw"), "id")


def _compute_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return ``whole_epochs`` per ``leaf``, and the cutoff sort key (``last_turn``) of its partial epoch, if any.

    A leaf's ``n`` documents are split into ``sqrt(n)`` equal-width buckets by sort key. The bucket totals identify
    which bucket contains the cutoff, and only that one is sorted, so for a leaf with ten billion documents one task
    handles a hundred thousand rows. Rows that share an id are aggregated first, since they all land in one bucket.
    """
    leaves = budgets.select(
        "path",
        expr("budget div supply").cast("int").alias("whole_epochs"),
        (F.col("budget") % F.col("supply")).alias("remainder"),
        ceil(sqrt("documents")).alias("buckets"),
    )
    keyed = token_counts.join(leaves.filter("remainder > 0"), "path").withColumn(
        "turn", _sampling_key(seed)
    )
    bucketed = keyed.withColumn(
        "bucket", floor(F.col("turn.draw") / 2.0**64 * F.col("buckets"))
    )

    bucket_totals = bucketed.groupBy("path", "remainder", "bucket").agg(
        F.sum("tokens").alias("bucket_tokens")
    )
    remaining_budget = F.col("remainder") - _exclusive_prefix_sum(
        "bucket_tokens", Window.partitionBy("path").orderBy("bucket")
    )
    cutoff_buckets = bucket_totals.withColumn("wanted", remaining_budget).filter(
        "wanted > 0 AND wanted <= bucket_tokens"
    )

    cutoff_bucket_rows = bucketed.join(
        stage(cutoff_buckets.select("path", "bucket", "wanted")), ["path", "bucket"]
    )
    tokens_per_id = cutoff_bucket_rows.groupBy("path", "wanted", "turn").agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = _exclusive_prefix_sum(
        "tokens", Window.partitionBy("path").orderBy("turn")
    )
    selected = tokens_per_id.withColumn("taken_before", preceding_tokens).filter(
        "taken_before < wanted"
    )
    cutoffs = selected.groupBy("path").agg(F.max("turn").alias("last_turn"))
    return leaves.join(cutoffs, "path", "left").select(
        to_json("path").alias("leaf"), "whole_epochs", "last_turn"
    )
