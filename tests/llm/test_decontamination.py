"""Test benchmark contamination detection against injected matches and brute-force results."""

import re

import pytest
from pyspark.sql.functions import explode, xxhash64

from leanrows.limits import BROADCAST_BYTES
from leanrows.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
    compute_window_fingerprints,
)
from tests.comparing import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpora import perturb_text, jaccard, generate_text, words

ITEM_SCHEMA = "item_id bigint, text string"


def bitwise_majority(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_window_fingerprints_match_simhash_and_codegen_fits_jit_limit(
    spark, table, rng, configure
):
    configure("spark.sql.adaptive.enabled", False)
    texts = table("words array<string>", [(words(rng, 70),), ([],)]).checkpoint()
    sizes = [1, 3, 13, 27, 61]
    hashes = [
        value
        for (value,) in collect_rows(
            texts.select(explode("words")).select(xxhash64("col"))
        )
    ]
    windows = compute_window_fingerprints(texts, sizes)
    actual = [
        (start, size, fingerprint % 2**64)
        for _, start, size, fingerprint in collect_rows(windows)
    ]
    assert_same_rows(
        actual,
        [
            (start, size, bitwise_majority(hashes[start : start + size]))
            for size in sizes
            for start in range(71 - size)
        ],
    )

    debug = spark._jvm.org.apache.spark.sql.execution.debug.package
    generated_code = debug.codegenString(windows._jdf.queryExecution().executedPlan())
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8_000
    assert not re.search("Exchange|Python", physical_plan(windows))


@pytest.mark.parametrize(
    "broadcast_bytes",
    [BROADCAST_BYTES.default, 80_000],
    ids=["one index", "index in slices"],
)
def test_matches_items_of_any_length_ignoring_case_and_punctuation(
    documents, table, rng, odd_rows, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    items = [generate_text(rng, length, "es") for length in (2, 14, 26, 27, 60, 200)]
    rows, expected = list(odd_rows), []
    for item_id, item in enumerate(items):
        for prefix_len, variant, gap_len in [
            (0, item, 0),
            (17, item.upper().replace(" ", "!!\n"), 9),
        ]:
            expected.append((len(rows), item_id, prefix_len, 1.0))
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, prefix_len)} {variant} {generate_text(rng, gap_len)} {variant}",
                )
            )
        rows.append((len(rows), " ".join(item.split()[::-1])))
    benchmark = table(
        ITEM_SCHEMA, [*enumerate(items), (1, items[1]), (90, None), (91, ""), (92, "?")]
    )
    assert_same_rows(
        find_benchmark_matches(documents([*rows, rows[-2]]), benchmark), expected
    )


def test_matches_items_in_cjk_text_without_spaces(documents, table):
    # The questions and documents are synthetic.
    items = ["哪一条河流经这座城市的中心", "この町でいちばん高い山はどれですかA2"]
    texts = [f"老师问{items[0]}呢", f"質問{items[1]}と書く", "哪一座城市的中心没有河流"]
    matches = find_benchmark_matches(
        documents(list(enumerate(texts))), table(ITEM_SCHEMA, list(enumerate(items)))
    )
    assert_same_rows(matches, [(0, 0, 3, 1.0), (1, 1, 2, 1.0)])


def test_reports_exact_jaccard_similarity_for_near_duplicates(documents, table, rng):
    items = [generate_text(rng, 80) for _ in range(60)]
    variants = [
        perturb_text(rng, item, 1 if item_id < 50 else 4)
        for item_id, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(rng, 5)} {variant} {generate_text(rng, 5)}"
        for variant in variants
    ]
    matches = collect_rows(
        find_benchmark_matches(
            documents(list(enumerate(texts))),
            table(ITEM_SCHEMA, list(enumerate(items))),
        )
    )
    assert len(matches) >= 48
    for doc_id, item_id, first_word, similarity in matches:
        passage = " ".join(texts[doc_id].split()[first_word : first_word + 80])
        assert (
            similarity
            == jaccard(passage, items[item_id])
            >= max(0.8, jaccard(variants[doc_id], items[doc_id]))
        )


def test_shared_template_is_not_flagged_as_contamination(documents, table, rng):
    template = generate_text(rng, 28)
    items = [f"{template} {generate_text(rng, 2)}" for _ in range(25)]
    clean_text = f"{template} another question"
    assert jaccard(clean_text, items[0]) > 0.8
    docs = documents([(1, clean_text), (2, items[3]), (None, None)])
    benchmark = table(ITEM_SCHEMA, list(enumerate(items)))
    assert_same_rows(
        drop_contaminated(docs, benchmark), documents([(1, clean_text), (None, None)])
    )


def test_handles_empty_documents_or_benchmark(documents, table):
    assert_same_rows(
        build_contamination_report(documents([(1, "text")]), table(ITEM_SCHEMA, [])),
        [(1, False, 0, 0.0)],
    )
    assert build_contamination_report(
        documents([]), table(ITEM_SCHEMA, [(1, "text")])
    ).isEmpty()
