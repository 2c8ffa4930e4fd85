"""Tests for SimHash grouping and connected components against brute-force references."""

import re

import numpy as np
import pytest
import xxhash

from leanrows.limits import BROADCAST_BYTES
from leanrows.llm.components import connected_components, build_spanning_edges
from leanrows.llm.simhash import (
    find_near_duplicate_edges,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import perturb_text, brute_force_components, generate_text


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    bit_counts = [
        np.count_nonzero(np.array(hashes, np.uint64) >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def generate_fingerprint_cluster(rng, count: int, max_flips: int) -> list[int]:
    """Generate distinct fingerprints by flipping up to ``max_flips`` low bits of a shared random centre."""
    centre = rng.getrandbits(63)
    return list(
        {
            centre
            ^ sum(1 << bit for bit in rng.sample(range(24), rng.randint(0, max_flips)))
            for _ in range(count)
        }
    )


def test_groups_match_brute_force(documents, rng, odd_rows):
    originals = [generate_text(rng, 400) for _ in range(6)]
    texts = [
        perturb_text(rng, rng.choice(originals), rng.randint(0, 3)) for _ in range(80)
    ]
    rows = [
        *enumerate([*texts, "One", "one", "É a", "é\va", "a b c", "A\fB\r\nC"]),
        *odd_rows,
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    component_ids = brute_force_components(
        fingerprints.keys() - {None},
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2,
    )
    assert len(set(component_ids.values())) < len(set(fingerprints.values())) - 10

    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in collect_rows(
            find_near_duplicate_groups(documents(rows))
        )
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, fingerprints[doc_id], component_ids.get(doc_id))
            for doc_id, _ in rows
        ],
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_search_matches_brute_force_pairs_per_bucket(rng, max_distance):
    fingerprints = rng.choices(generate_fingerprint_cluster(rng, 300, 6), k=400) + [
        2**64 - 1,
        2**64 - 2,
        2**63 - 1,
    ]
    buckets = np.sort(
        [rng.choice([0, 0, 0, rng.randrange(60)]) for _ in fingerprints[3:]] + [99] * 3
    )
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    pairs = [
        (i, j) for i in range(len(fingerprints)) for j in range(i + 1, bucket_ends[i])
    ]
    expected = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]
    assert (
        sorted(
            zip(
                *find_near_duplicate_pairs(
                    np.array(fingerprints, np.uint64), bucket_ends, max_distance
                )
            )
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_components(table, rng):
    fingerprints = generate_fingerprint_cluster(rng, 500, 6)
    edges = collect_rows(
        find_near_duplicate_edges(
            table("node bigint, fingerprint bigint", list(enumerate(fingerprints))),
            2,
            bucket_rows=60,
        )
    )
    expected = brute_force_components(
        range(len(fingerprints)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2,
    )
    undirected_edges = {frozenset(edge) for edge in edges}
    assert (
        brute_force_components(
            range(len(fingerprints)), lambda a, b: {a, b} in undirected_edges
        )
        == expected
    )


def test_components_handle_long_path_star_and_degenerate_edges(table, rng):
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (7_000, 7_000),
        (-1, -2),
        (-2, -1),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 400), 500]),
        (-1, -2),
    ]
    assert_same_rows(
        connected_components(table("a bigint, b bigint", [*edges, (None, 5)])), expected
    )
    assert_same_rows(
        zip(*build_spanning_edges(*np.array(edges).T).to_pydict().values()), expected
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 1])
def test_keeps_one_unmodified_row_per_group(documents, configure, broadcast_bytes):
    configure(BROADCAST_BYTES, broadcast_bytes)
    expected = [(1, "a b c d"), (4, "other"), (5, None), (None, "a b c d")]
    docs = documents(
        [(3, "A  b c D"), (1, "a b c d"), (6, ""), (3, "A  b c D"), *expected]
    )
    assert_same_rows(drop_near_duplicates(docs), documents(expected))


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents([])).isEmpty()


@pytest.mark.parametrize("step", [1, -1])
def test_texts_with_same_id_are_deduplicated_independently(documents, rng, step):
    duplicated, unique, first, second, case_variant = (
        generate_text(rng, 80) for _ in range(5)
    )
    expected = [
        (3, duplicated),
        (7, unique),
        (8, first),
        (8, second),
        (9, case_variant.upper()),
    ]
    duplicate_rows = [(7, duplicated), (8, first), (9, case_variant), (10, second)]
    assert_same_rows(
        drop_near_duplicates(documents([*duplicate_rows, *expected][::step])),
        documents(expected),
    )


def test_shared_id_does_not_merge_groups(documents, rng):
    original = generate_text(rng, 400)
    unrelated = generate_text(rng, 400)
    fingerprint = reference_simhash(original)
    variants = (perturb_text(rng, original, 1) for _ in range(100))
    near_duplicate = next(
        text
        for text in variants
        if (reference_simhash(text) ^ fingerprint).bit_count() == 1
    )
    groups_df = find_near_duplicate_groups(
        documents([(1, original), (2, near_duplicate), (2, unrelated), (3, unrelated)])
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (2, 2), (3, 2)]
    )
