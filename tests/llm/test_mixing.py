"""Test hierarchical token budgets against hand-computed values and prefix sampling against brute-force results."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, xxhash64

from leanrows.limits import BROADCAST_BYTES
from leanrows.llm.mixing import (
    MixtureLevel,
    Mixture,
    sample_mixture,
    compute_token_budgets,
)
from tests.comparing import assert_same_rows, physical_plan, collect_rows

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, domain string, source string, size bigint"
NESTED_MIXTURE = Mixture(
    [
        MixtureLevel("domain", "domain", {"web": 1, "books": 1, "spam": 0}),
        MixtureLevel("source", "source", {"a": 3}),
    ],
    max_epochs=2,
    tokens="size",
)


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        (80, [30, 10, 20, 20]),
        (200, [40, 60, 50, 50]),
        (1_001, [40, 200, 381, 380]),
        (10**6, [40, 200, 2_000, 2_200]),
    ],
    ids=[
        "no shortage",
        "a sibling covers it",
        "then the parent's siblings",
        "the corpus is short",
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(table, total, budgets):
    leaves = [
        ("web", "a", 20),
        ("web", "b", 100),
        ("books", "c", 1_000),
        ("books", None, 1_100),
    ]
    docs = table(
        DOCUMENT_SIZE_SCHEMA,
        [
            (n, *leaf)
            for n, leaf in enumerate(
                [*leaves, ("spam", "a", 99), ("web", "void", None)]
            )
        ],
    )
    expected = [(*leaf, budget) for leaf, budget in zip(leaves, budgets)]
    assert_same_rows(
        compute_token_budgets(docs, replace(NESTED_MIXTURE, total_tokens=total)),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 1])
def test_samples_shortest_prefix_across_epochs_that_meets_each_leaf_budget(
    table, rng, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    leaves = (
        [("web", "a")] * 12
        + [("web", "b")] * 3
        + [("books", "c"), ("books", None)] * 3
        + [("spam", "d")]
    )
    docs = table(
        DOCUMENT_SIZE_SCHEMA,
        [(doc_id, *rng.choice(leaves), rng.randint(1, 50)) for doc_id in range(1_000)],
    )
    mixture, expected = NESTED_MIXTURE, []
    budgets = Counter(
        {
            source: budget
            for _, source, _, budget in collect_rows(
                compute_token_budgets(docs, mixture)
            )
        }
    )
    assert budgets.total() == sum(size for *_, size in collect_rows(docs))
    for epoch in range(2):
        for doc_id, _, source, size in collect_rows(
            docs.orderBy(xxhash64(lit(42), lit(epoch), "doc_id"))
        ):
            if budgets[source] > 0:
                budgets[source] -= size
                expected.append((doc_id, epoch, size))
    assert {epoch for _, epoch, _ in expected} == {0, 1}
    assert_same_rows(
        sample_mixture(docs, mixture).select("doc_id", "epoch", "n_tokens"), expected
    )


def test_samples_whole_non_blank_documents_without_shuffle(documents, odd_rows):
    sampled = sample_mixture(
        documents(odd_rows), Mixture([MixtureLevel("source", "source")])
    )
    assert_same_rows(sampled.drop("epoch", "n_tokens"), documents(odd_rows[3:]))
    assert not re.search("Exchange hash|Python", physical_plan(sampled))


def test_samples_rows_with_duplicate_id_together(table):
    docs = table(
        DOCUMENT_SIZE_SCHEMA,
        [(doc_id, "web", "a", 1) for doc_id in (1, 2, None) for _ in range(500)],
    )
    counts_by_id = Counter(
        collect_rows(
            sample_mixture(docs, replace(NESTED_MIXTURE, total_tokens=501)).select(
                "doc_id"
            )
        )
    )
    assert list(counts_by_id.values()) == [500, 500]


def test_empty_input_returns_no_rows(table):
    assert sample_mixture(table(DOCUMENT_SIZE_SCHEMA, []), NESTED_MIXTURE).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="weights of lang"):
        MixtureLevel("lang", "lang", {"en": -1})
