"""Tests for token counts, using full-text tokenization as the reference."""

import json
import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from leanrows.llm.token_counts import with_token_counts
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpora import generate_text

FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0",
    *map(chr, [0x0301, 0x0338, 0x1680, 0x180E, 0x2003, 0x200B, 0x2028, 0x3000]),
    *".,;:!?'-<|>=aZ7éßİΣ½中\N{GRINNING FACE}",
    *[
        "  ",
        " ",
        " ",
        "'s",
        "'LL",
        "the",
        "word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "x" * 300,
    ],
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "table_entries"),
    [
        ("word_bpe_49k.json", 100_000),
        ("word_bpe_49k.json", 0),
        ("byte_bpe_50k.json", 400),
    ],
)
def test_counts_match_full_text_tokenization(
    documents, rng, odd_rows, name, table_entries
):
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3_000)
    ]
    rows = [
        *odd_rows,
        *enumerate([*fuzzed_texts, *(generate_text(rng, 50, "fr") for _ in range(50))]),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    docs = documents(rows)
    counts_df = with_token_counts(
        docs, tokenizer_file(name), sample_rows=1_000, table_entries=table_entries
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
    assert counts_df.columns == [
        *docs.columns,
        "n_tokens",
    ] and "Exchange" not in physical_plan(counts_df)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "")], [(1, " ")]],
    ids=["no rows", "no bytes", "one byte"],
)
def test_handles_input_without_tokens(documents, rows):
    counts_df = with_token_counts(documents(rows), tokenizer_file("word_bpe_49k.json"))
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), [(doc_id, 0) for doc_id, _ in rows]
    )


def test_rejects_tokenizer_with_cross_word_context(documents, tmp_path):
    tokenizer_config = json.loads(Path(tokenizer_file("byte_bpe_50k.json")).read_text())
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    (tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="independently"):
        with_token_counts(documents([]), str(tmp_path / "tokenizer.json"))
