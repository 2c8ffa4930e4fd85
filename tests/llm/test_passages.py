"""Tests for paragraph and passage deduplication, using injected duplicates and brute-force references."""

import numpy as np
import pytest

from leanrows.functions.columns import quoted
from leanrows.limits import BROADCAST_BYTES
from leanrows.llm import minhash
from leanrows.llm.minhash import Banding, hash_shingles, find_verified_edges
from leanrows.llm.passages import PassageDedupConfig, remove_repeated_passages
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import jaccard, brute_force_components, generate_text, words


def test_tuned_banding_matches_expected_collision_rates(rng):
    banding = PassageDedupConfig().banding
    assert (banding.bands, banding.rows) == (12, 5) and banding.collision_chance(
        0.8
    ) >= 0.99

    def collides(shared_shingles: int) -> bool:
        hashes = hash_shingles(generate_text(rng, 104).encode(), 5)
        offset = (100 - shared_shingles) // 2
        first, second = banding.buckets(
            hashes, np.array([0, offset]), np.array([100 - offset, 100])
        )
        return (first == second).any()

    assert np.mean([collides(80) for _ in range(500)]) > 0.975
    assert np.mean([collides(20) for _ in range(500)]) < 0.02
    with pytest.raises(ValueError, match="cannot give a recall"):
        Banding.tuned(0.1, 0.999, 8)


def test_tiled_bucket_components_match_brute_force(table, rng, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_SETS", 16)
    sets = [set(range(start, start + 40)) for start in rng.sample(range(400), 150)]
    members_df = table(
        "bucket bigint, key bigint, copies bigint",
        [(1, key, 1) for key in range(len(sets))],
    )
    shingles_df = table(
        "key bigint, shingles array<bigint>", list(enumerate(map(sorted, sets)))
    )
    edges = {
        frozenset(edge)
        for edge in collect_rows(find_verified_edges(members_df, shingles_df, 0.8))
    }
    expected = brute_force_components(
        range(len(sets)),
        lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8,
    )
    assert 5 < len(set(expected.values())) < 100
    assert (
        brute_force_components(range(len(sets)), lambda a, b: {a, b} in edges)
        == expected
    )


def test_removes_only_repeated_passages_from_later_documents(
    documents, rng, odd_rows, configure
):
    configure(BROADCAST_BYTES, 1)
    paragraph = words(rng, 200)
    passage = generate_text(rng, 50, "de")
    intra_doc_repeat = generate_text(rng, 60)

    def replace_words(*positions: int) -> str:
        return " ".join(
            "changed" if position in positions else word
            for position, word in enumerate(paragraph)
        )

    chain = [
        replace_words(),
        replace_words(20, 60, 100),
        replace_words(20, 60, 100, 140, 160, 180),
    ]
    assert (
        jaccard(chain[0], chain[2])
        < 0.8
        < min(jaccard(chain[0], chain[1]), jaccard(chain[1], chain[2]))
    )
    prefix = generate_text(rng, 90, "fr")
    suffix = generate_text(rng, 70)
    unchanged_rows = [
        (1, f"first\n{chain[0]}\nAll rights reserved."),
        (2, f"{generate_text(rng, 80)} {passage} {generate_text(rng, 80)}"),
        (3, f"{generate_text(rng, 100)}\nAll rights reserved."),
        (4, f"{intra_doc_repeat}\n{intra_doc_repeat}"),
        (10, "Another text under the id of one that is cut"),
        (None, chain[0]),
        *odd_rows,
    ]
    duplicates = {
        10: f"é\n{chain[2]}\nend",
        11: chain[1].upper(),
        12: f"{prefix} {passage.replace(' ', chr(10), 9)} {suffix}",
    }
    docs = documents([*unchanged_rows, *duplicates.items()])
    result = remove_repeated_passages(docs).checkpoint()

    assert_same_rows(
        result.filter("removed_bytes = 0").select(*map(quoted, docs.columns)),
        documents(unchanged_rows),
    )
    deduped = {row.doc_id: row for row in result.filter("removed_bytes > 0").collect()}
    assert (deduped[10].text, deduped[11].text) == ("é\nend", "")
    assert (
        deduped[12].text.startswith(prefix)
        and deduped[12].text.endswith(suffix)
        and len(deduped[12].text.split()) <= 160 + 18
    )
    for doc_id, row in deduped.items():
        [(start, end)], original = row.removed_spans, duplicates[doc_id].encode()
        assert (
            original[:start] + original[end:] == row.text.encode()
            and row.removed_bytes == end - start
        )


def test_detects_fifty_word_passages_at_any_offset(documents, rng):
    passages = [generate_text(rng, 50) for _ in range(100)]
    texts = [
        f"{generate_text(rng, rng.randrange(40))} {passage} {generate_text(rng, rng.randrange(40))}"
        for passage in passages * 2
    ]
    result = remove_repeated_passages(documents(list(enumerate(texts))))
    assert_same_rows(
        result.filter("removed_bytes > 0").select("doc_id"),
        [(doc_id,) for doc_id in range(100, 200)],
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).isEmpty()
