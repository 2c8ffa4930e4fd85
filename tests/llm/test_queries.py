"""Tests for the built-in corpus queries and the corpus pipeline on the sample tables."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from leanrows.cli import main
from leanrows.llm import queries
from leanrows.llm.__main__ import COMMANDS
from leanrows.sources.parquet import read_table, table_path
from leanrows.sources.workspace import stage
from tests.comparing import assert_same_rows, collect_rows, collect_values
from tests.llm.corpora import CLASHING_NAMES, brute_force_components
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_simhash import reference_simhash

TABLES = ("documents", "labels", "benchmark")


@pytest.fixture(scope="module")
def corpus(sample_dir) -> pd.DataFrame:
    """Return the sample documents indexed by ID, with labels and a flag for word-for-word benchmark contamination."""
    docs, labels, benchmark = (
        pd.read_parquet(table_path(sample_dir, name)) for name in TABLES
    )

    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    benchmark_texts = benchmark["text"].map(normalize)
    docs["leaks"] = [
        any(item in text for item in benchmark_texts)
        for text in docs["text"].map(normalize)
    ]
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()


def collect_by_doc_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


def test_simhash_groups(spark, sample_dir, corpus):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in corpus["text"].items()
    }
    component_ids = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_nearest_embeddings(spark, sample_dir):
    embeddings = pd.read_parquet(table_path(sample_dir, "embeddings")).sort_values(
        "vec_id"
    )
    expected = brute_force_neighbours(
        np.stack(embeddings["embedding"]).astype(float), range(0, len(embeddings), 50)
    )
    actual = {
        (query, row): score
        for query, _, row, score in collect_rows(
            queries.nearest_embeddings(spark, sample_dir)
        )
    }
    assert len(actual) == len(expected)
    assert (
        np.mean(
            [
                actual.get((query, row)) == pytest.approx(score, 1e-12)
                for query, _, row, score in expected
            ]
        )
        >= 0.9
    )


def test_deduplicated_passages(spark, sample_dir, corpus):
    def find_docs_with_repeats(texts: pd.Series, ngram_size: int) -> set[int]:
        first_doc_by_hash, repeat_doc_ids = {}, set()
        for doc_id, words in texts.map(
            lambda text: text.encode().lower().split()
        ).items():
            hashes = [
                hash(tuple(words[start : start + ngram_size]))
                for start in range(len(words) - ngram_size + 1)
            ]
            repeat_doc_ids |= {
                doc_id
                for ngram_hash in hashes
                if first_doc_by_hash.setdefault(ngram_hash, doc_id) != doc_id
            }
        return repeat_doc_ids

    result = collect_by_doc_id(queries.deduplicated_passages(spark, sample_dir))
    assert result.index.equals(corpus.index) and not find_docs_with_repeats(
        result["text"], 50
    )
    modified_ids = set(result.index[result["text"] != corpus["text"]])
    assert (
        set()
        < find_docs_with_repeats(corpus["text"], 50)
        <= modified_ids
        <= find_docs_with_repeats(corpus["text"], 20)
    )


def test_shard_manifest_via_cli(spark, sample_dir, corpus, tmp_path):
    assert (
        main(
            [
                "query",
                "shard_manifest",
                "--input",
                sample_dir,
                "--output",
                str(tmp_path),
            ],
            COMMANDS,
        )
        == 0
    )
    result = collect_by_doc_id(spark.read.parquet(str(tmp_path)))
    encoded = corpus["text"].map(str.encode)
    assert result["size"].equals(encoded.map(len) + 1) and result["text_crc32"].equals(
        encoded.map(zlib.crc32)
    )
    assert sorted(zip(result["slot"], result["shard"])) == [
        divmod(n, 16) for n in range(len(corpus))
    ]


def test_benchmark_contamination(spark, sample_dir, corpus):
    assert corpus["leaks"].any()
    assert collect_by_doc_id(queries.benchmark_contamination(spark, sample_dir))[
        "contaminated"
    ].equals(corpus["leaks"])


def test_token_counts(spark, sample_dir, corpus):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    counts = map(
        len, tokenizer.encode_batch(list(corpus["text"]), add_special_tokens=False)
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(corpus["text"].items(), counts)
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_mixed_corpus(spark, sample_dir, corpus):
    mixed = collect_by_doc_id(queries.mixed_corpus(spark, sample_dir))
    total_tokens = corpus["text"].str.split().str.len().sum()
    assert total_tokens <= mixed["n_tokens"].sum() < 1.15 * total_tokens and set(
        mixed["epoch"]
    ) == {0, 1}
    assert (
        mixed["n_tokens"][mixed["source"].isin(queries.DOMAIN_SOURCES["books"])].sum()
        >= 0.25 * total_tokens
    )


@pytest.mark.parametrize(
    ("query", "label", "answer", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", "predicted", 4, 2, 0.95),
        (queries.toxicity_scores, "toxic", "predicted", 3, 1, 0.93),
        (queries.language_predictions, "lang", "lang_pred", 3, 1, 0.98),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_accuracy(
    spark, sample_dir, corpus, tmp_path, query, label, answer, folds, fold, accuracy
):
    """Check accuracy with all held-out input labels corrupted, so label leakage can only lower the score."""
    is_held_out = corpus.index.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    ).to_numpy()
    corrupted = corpus.astype({"quality": "Int32", "toxic": "Int32"})
    corrupted.loc[is_held_out, label] = (
        "xx" if label == "lang" else 1 - corrupted[label]
    )
    for name in ("documents", "labels"):
        corrupted.reset_index().to_parquet(table_path(tmp_path, name))
    result = collect_by_doc_id(query(spark, str(tmp_path)))
    assert (result["held_out"] == is_held_out).all() and result["score"].between(
        0, 1
    ).all()
    assert (result[answer] == corpus[label])[
        is_held_out & corpus[label].notna()
    ].mean() >= accuracy


def test_pipeline_stages_take_effect_and_handle_edge_cases(
    spark, sample_dir, corpus, documents, odd_rows
):
    docs = read_table(spark, sample_dir, "documents")
    docs = docs.withColumns(
        {name: lit("mine") for name in CLASHING_NAMES if name not in docs.columns}
    )
    docs = docs.unionByName(documents(odd_rows), allowMissingColumns=True)
    columns = docs.columns
    ids = {"input": Counter(collect_values(docs, "doc_id"))}
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, sample_dir))
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        ids[name] = Counter(collect_values(docs, "doc_id"))

    is_dropped = ~corpus.index.isin(ids["toxicity"])
    assert (
        is_dropped[corpus["toxic"] == 1].mean() > 0.6
        and is_dropped[corpus["toxic"] == 0].mean() < 0.01
    )
    assert (
        corpus["text"][corpus.index.isin(ids["near_duplicates"])].is_unique
        and ids["near_duplicates"][9_006] == 1
    )
    contaminated_ids = set(corpus.index[corpus["leaks"]])
    assert (
        ids["decontamination"].keys()
        == ids["near_duplicates"].keys() - contaminated_ids
        != ids["near_duplicates"].keys()
    )
    assert (
        ids["mixing"].keys() < ids["decontamination"].keys()
        and ids["sharding"] == ids["mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in TABLES:
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            table_path(tmp_path, name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "shards")).isEmpty()
