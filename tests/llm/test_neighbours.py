"""Test multi-index hashing against brute-force nearest neighbour search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from leanrows.llm.neighbours import HashIndex, codes_within
from tests.comparing import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors: np.ndarray, query_ids, k: int = 5) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return expected


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9, 24])
def test_probing_returns_exactly_the_codes_within_hamming_radius(radius):
    codes = np.random.default_rng(1).integers(64, size=(3_000, 4)).astype(np.uint16)
    for query, matches in zip(
        codes[:20], codes_within(codes, codes[:20], radius, substring_bits=6)
    ):
        assert (
            matches.tolist()
            == np.flatnonzero(
                np.bitwise_count(codes ^ query).sum(axis=1) <= radius
            ).tolist()
        )


def test_small_radius_gives_high_recall_for_clustered_vectors_across_blocks(table):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((40, 24))[
        rng.integers(40, size=900)
    ] + 0.2 * rng.standard_normal((900, 24))
    points[600:] = points[0]
    vectors = table(VECTOR_SCHEMA, list(enumerate(points.tolist())))
    queries = vectors.filter("vec_id % 3 = 0")
    expected = brute_force_neighbours(points, range(0, 900, 3))
    index = HashIndex.fit(vectors, substrings=8, substring_bits=8, sample_rows=500)
    assert index.radius < 16
    assert_same_rows(index.exact_nearest(vectors, queries), expected)

    retrieved = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in collect_rows(index.nearest(vectors, queries))
    }
    recall = np.mean(
        [(query_id, vec_id) in retrieved for query_id, _, vec_id, _ in expected]
    )
    assert len(retrieved) == len(expected) and recall >= 0.9
    assert index.measure_recall(vectors, queries) == pytest.approx(recall)


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(table):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (3, [0.0, 2.0]),
        (3, [0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors = table(
        VECTOR_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
    ).selectExpr("*", "1 id", "2 vector")
    neighbours = replace(HashIndex.fit(vectors), radius=0).nearest(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_same_rows(
        neighbours, [(0, 1, 1, math.sqrt(0.5)), (0, 2, 3, 0.0), (0, 3, 2, -1.0)]
    )


def test_deduplicates_by_id_keeping_minimum_vector(table):
    duplicate_rows = [(1, [float(n), 1.0]) for n in range(2_000)] + [
        (1, [-1.0]),
        (1, None),
    ]
    vectors = table(VECTOR_SCHEMA, [(0, [0.0, 3.0]), *duplicate_rows, (2, [1.0, 0.0])])
    neighbours = HashIndex.fit(vectors, sample_rows=10).nearest(
        vectors, vectors.filter("vec_id < 2")
    )
    assert_same_rows(
        neighbours, [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (1, 1, 0, 1.0), (1, 2, 2, 0.0)]
    )


def test_empty_input_returns_no_neighbours(table):
    vectors = table(VECTOR_SCHEMA, [])
    assert HashIndex.fit(vectors).nearest(vectors, vectors).isEmpty()
