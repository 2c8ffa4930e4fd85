"""Exact token counts without running the tokenizer over most of the text.

A tokenizer splits text into pre-tokens and encodes each independently, so a token count is a sum over pre-tokens,
most of which are frequent. Their encoded lengths are looked up in a broadcast hash table. Misses fall back to a
cache that lives as long as the Python worker, and only cache misses are encoded. Pre-tokens are never shuffled.
"""

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from leanrows.llm.arrays import iter_byte_chunks, encode_utf8
from leanrows.llm.sampling import deterministic_uniform

_SAMPLE_TASKS = 4
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_PRE_TOKEN_BYTES = 60

_IS_WHITESPACE_BYTE = np.isin(np.arange(256), list(b" \t\n\r"))
_IS_PUNCTUATION_BYTE = np.isin(np.arange(256), list(b".,;:!?"))
_IS_LETTER_BYTE = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_TEXT = "It's 12,345.6 km.\n\nA  café, \N{NO-BREAK SPACE} naïve!? \t'd 中文\N{IDEOGRAPHIC SPACE} x=y;z "


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    sample_rows: int = 40_000,
    table_entries: int = 1_000_000,
) -> DataFrame:
    """Add ``n_tokens``, the token count from a ``tokenizers`` file, with no inserted tokens, truncation or padding.

    A special token that appears in the text counts as one token. Null and empty texts count as 0. Every row is
    counted, including duplicates, and empty input returns no rows. Raises ``ValueError`` if the tokenizer's tokens
    can span words.

    :param sample_rows: approximate number of documents sampled to find frequent pre-tokens.
    :param table_entries: maximum number of pre-tokens in the broadcast table, at up to 40 bytes each.
        Like ``sample_rows``, it affects performance only, not the counts.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_pre_token_independence(_load(tokenizer_json))
    keys, lengths = _build_hash_table(
        *_find_frequent_pre_tokens(docs, tokenizer_json, sample_rows, table_entries)
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"arguments": (tokenizer_json, keys, lengths)}
    )

    @arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so storing the counter there preserves its cache.
        if "counter" not in broadcast_state.value:
            broadcast_state.value["counter"] = _CachedTokenCounter(
                *broadcast_state.value["arguments"]
            )
        return pa.array(
            np.concatenate(
                [
                    broadcast_state.value["counter"].count(*chunk)
                    for chunk in iter_byte_chunks(texts)
                ]
            )
        )

    return docs.withColumn("n_tokens", count_tokens(encode_utf8("text")))


class _CachedTokenCounter:
    def __init__(self, tokenizer_json: str, keys: np.ndarray, lengths: np.ndarray):
        self._tokenizer = _load(tokenizer_json)
        self._keys, self._lengths = keys, lengths
        self._cache: dict[bytes, int] = {}

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each text concatenated in ``data``."""
        boundaries, pre_tokens = _pre_tokenize(data, offsets)
        dict_encoded = pre_tokens.dictionary_encode()
        distinct_pre_tokens = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        lengths = _look_up_lengths(
            self._keys, self._lengths, _hash_pre_tokens(distinct_pre_tokens)
        )
        table_misses = np.flatnonzero(lengths < 0)
        lengths[table_misses] = self._through_cache(distinct_pre_tokens[table_misses])
        cumulative_counts = np.concatenate(
            [[0], lengths[dict_encoded.indices.to_numpy()].cumsum()]
        )
        return np.diff(cumulative_counts[np.searchsorted(boundaries, offsets)])

    def _through_cache(self, pre_tokens: np.ndarray) -> np.ndarray:
        lengths = np.array(
            [self._cache.get(pre_token, -1) for pre_token in pre_tokens], np.int64
        )
        cache_misses = np.flatnonzero(lengths < 0)
        lengths[cache_misses] = new_lengths = _compute_encoded_lengths(
            self._tokenizer, pre_tokens[cache_misses]
        )
        if len(self._cache) > _MAX_CACHE_ENTRIES:
            self._cache.clear()
        self._cache.update(
            entry
            for entry in zip(pre_tokens[cache_misses], new_lengths)
            if len(entry[0]) <= _MAX_CACHED_PRE_TOKEN_BYTES
        )
        return lengths


def _pre_tokenize(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets of guaranteed pre-token boundaries and the segments between them.

    Splits at text boundaries, at the start of a whitespace run, and before punctuation that follows an ASCII letter.
    Boundaries that would require Unicode tables to detect are skipped, so a segment may contain several pre-tokens.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (_IS_WHITESPACE_BYTE[data[1:]] & (data[:-1] > ord(" "))) | (
        _IS_PUNCTUATION_BYTE[data[1:]] & _IS_LETTER_BYTE[data[:-1]]
    )
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return boundaries, pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )


def _load(tokenizer_json: str) -> Tokenizer:
    # Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _compute_encoded_lengths(tokenizer: Tokenizer, pre_tokens) -> list[int]:
    texts = [pre_token.decode(errors="replace") for pre_token in pre_tokens]
    batches = (texts[start : start + 10_000] for start in range(0, len(texts), 10_000))
    return [
        len(tokens)
        for batch in batches
        for tokens in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def _validate_pre_token_independence(tokenizer: Tokenizer) -> None:
    added_tokens_text = "".join(
        f" a {token.content} b"
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = (_PROBE_TEXT + added_tokens_text).encode()
    _, pre_tokens = _pre_tokenize(
        np.frombuffer(probe, np.uint8), np.array([0, len(probe)])
    )
    encodings = tokenizer.encode_batch(
        [text.decode() for text in [probe, *pre_tokens.to_pylist()]], False, False
    )
    if encodings[0].ids != [
        token for encoding in encodings[1:] for token in encoding.ids
    ]:
        raise ValueError(
            "this tokenizer does not encode words and punctuation independently of their neighbours"
        )


def _find_frequent_pre_tokens(
    docs: DataFrame, tokenizer_json: str, sample_rows: int, max_entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and encoded lengths of a sample's most frequent pre-tokens, counted and encoded per partition."""

    def encode_top_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for chunk in (
            chunk for batch in batches for chunk in iter_byte_chunks(batch[0])
        ):
            counts.update(_pre_tokenize(*chunk)[1].to_numpy(zero_copy_only=False))
            if len(counts) > 2 * max_entries:
                counts = Counter(dict(counts.most_common(max_entries)))
        top_pre_tokens = [
            text
            for text, _ in counts.most_common(max_entries // _SAMPLE_TASKS)
            if len(text) <= _MAX_CACHED_PRE_TOKEN_BYTES
        ]
        lengths = pa.array(
            _compute_encoded_lengths(_load(tokenizer_json), top_pre_tokens), pa.int16()
        )
        yield pa.record_batch(
            {"key": _hash_pre_tokens(top_pre_tokens), "length": lengths}
        )

    sample = docs.filter(
        deterministic_uniform(seed=0) * docs.count() < sample_rows
    ).select(encode_utf8("text"))
    entries = (
        sample.repartition(_SAMPLE_TASKS)
        .mapInArrow(encode_top_pre_tokens, "key bigint, length smallint")
        .toArrow()
    )
    keys, first_indices = np.unique(entries["key"].to_numpy(), return_index=True)
    return keys, entries["length"].to_numpy()[first_indices]


def _hash_pre_tokens(pre_tokens) -> np.ndarray:
    """Return odd 64-bit hashes, reserving 0 for empty slots. One in 10^13 absent pre-tokens collides with a key."""
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, pre_tokens), np.uint64, len(pre_tokens)
        ).view(np.int64)
        | 1
    )


def _build_hash_table(
    keys: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a linear-probing hash table with a load factor of at most 0.5."""
    size = 1 << (2 * len(keys)).bit_length()
    table_keys = np.zeros(size, np.int64)
    table_lengths = np.full(size, -1, np.int16)
    while len(keys):
        slots = _probe_slots(table_keys, keys)
        table_keys[slots] = keys
        inserted = table_keys[slots] == keys
        table_lengths[slots[inserted]] = lengths[inserted]
        keys = keys[~inserted]
        lengths = lengths[~inserted]
    return table_keys, table_lengths


def _look_up_lengths(
    table_keys: np.ndarray, table_lengths: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the stored length for each key, or -1 if the key is missing."""
    return table_lengths[_probe_slots(table_keys, keys)].astype(np.int64)


def _probe_slots(table_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the slot containing each key, or the empty slot where it would be inserted."""
    slots = (keys >> 1) % len(table_keys)
    pending = np.arange(len(keys))
    while len(pending):
        stored_keys = table_keys[slots[pending]]
        pending = pending[(stored_keys != 0) & (stored_keys != keys[pending])]
        slots[pending] = (slots[pending] + 1) % len(table_keys)
    return slots
