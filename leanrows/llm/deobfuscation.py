"""Restore words obfuscated with homoglyphs, separators or repetition: ``h3ll0``, ``h.e.l.l.o``, ``heeello``.

Obfuscation is modelled as a noisy channel. Each character of a suspicious segment has a few candidate replacements,
and the Viterbi algorithm finds the path with the lowest combined channel and character language model cost.
The model is trained on the corpus itself, so it needs no language configuration.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, lit

from leanrows.llm.arrays import iter_byte_chunks, iter_texts, encode_utf8

# Digits and symbols mapped to the letters they can represent.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "i", "|": "il", "+": "t"},
}
# Cyrillic and Greek homoglyphs of Latin letters.
NON_LATIN_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіј", "abekmhopctyxsij")),
    **dict(zip("αεικνορτυχ", "aeikvoptux")),
}
SEPARATORS = " .,-_*/~·"
# An asterisk may also mask a vowel.
_MASK, _VOWELS = "*", "aeiou"

# Channel costs of candidate replacements, in nats.
_HOMOGLYPH_COST = 1.0
_MASKED_VOWEL_COST = 2.0
# Double letters are common in real words, but triple letters are very rare.
_COLLAPSED_DOUBLE_COST = 1.0
_DROPPED_REPEAT_COST = 0.2
# The separator used to space out letters rarely also separates words. Other separators are more likely to be genuine.
_KEPT_SPACING_COST = 4.0
_DROPPED_GAP_COST = 1.0
# A double letter is suspicious if its repeat probability is below this threshold. Triple letters always are.
_RARE_DOUBLE_THRESHOLD = 0.002

_NGRAM_ORDER = 4
_BREAK = 0
_DIGIT = 27
_SIGN = 28
_OTHER_LETTER = 29
_NUM_SYMBOLS = 30
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
_ASCII_SYMBOLS = {
    **dict.fromkeys(HOMOGLYPHS, _SIGN),
    **dict.fromkeys(digits, _DIGIT),
    **{letter: symbol for symbol, letter in enumerate(ascii_lowercase, 1)},
}
_BYTE_SYMBOLS = np.int32(
    [_ASCII_SYMBOLS.get(chr(byte), _BREAK) for byte in range(128)]
    + [_OTHER_LETTER] * 128
)
_SEGMENT_CACHE_SIZE = 100_000
_MAX_CACHED_SEGMENT_LENGTH = 64

_LETTER_PATTERN = r"[^\W\d_]"
_GLYPH_PATTERN = r"(?:[^\W_]|[@$!|+])"
_SEPARATOR_PATTERN = f"[{re.escape(SEPARATORS)}]"
_INVISIBLE_CHAR_RE = re.compile(r"[\u00ad\u200b-\u200f\u2060\ufeff]")
_REST_OF_WORD_RE = re.compile(f"{_GLYPH_PATTERN}*")
_GAP_OR_GLYPH_RE = re.compile(f"({_SEPARATOR_PATTERN}+)|(.)", re.DOTALL)
_LETTER_SPACING_RE = re.compile(
    f"(?<={_GLYPH_PATTERN})(?<!{_GLYPH_PATTERN}.){_SEPARATOR_PATTERN}++(?={_GLYPH_PATTERN}(?!{_GLYPH_PATTERN}))"
)
_OBFUSCATION_REGEXES = (
    # A homoglyph before a letter, or one or two homoglyphs at the end of a word.
    re.compile(
        rf"[0-9@$!|+](?:(?={_LETTER_PATTERN})|(?<={_LETTER_PATTERN}[0-9@$])[0-9@$]?+(?![0-9@$]))"
    ),
    # Three or more single characters with separators between them. The match starts after the first character.
    re.compile(
        rf"{_SEPARATOR_PATTERN}(?=.?{_SEPARATOR_PATTERN})(?<={_GLYPH_PATTERN}.)(?<!{_GLYPH_PATTERN}..){_SEPARATOR_PATTERN}{{0,2}}{_GLYPH_PATTERN}"
        rf"(?:{_SEPARATOR_PATTERN}{{1,3}}{_GLYPH_PATTERN}(?![^\W_]))+"
    ),
    # Punctuation inside a word.
    re.compile(
        rf"[-._*](?=[^\W_])(?<={_LETTER_PATTERN}.){_GLYPH_PATTERN}++(?:[-._*]{_GLYPH_PATTERN}++)*+"
    ),
    # A non-Latin homoglyph next to a Latin letter.
    re.compile(rf"[{''.join(NON_LATIN_HOMOGLYPHS)}](?:(?=[a-z])|(?<=[a-z].))"),
    re.compile(r"([a-z])\1\1"),
)


@dataclass
class Deobfuscator:
    """Character 4-gram model storing each symbol's cost per context, in nats, and the rarely doubled letters."""

    costs: np.ndarray
    rarely_doubled: str = ""
    _decoded: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the model on 4-gram counts, excluding suspicious segments. There are at most 810,000 distinct 4-grams."""
        partition_counts = docs.select(
            encode_utf8(concat("text", lit("\n")))
        ).mapInArrow(_count_ngrams, "gram int, count bigint")
        totals = (
            partition_counts.groupBy("gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER)
        counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
        return cls.from_counts(counts.reshape([_NUM_SYMBOLS] * _NGRAM_ORDER))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Deobfuscator":
        """Build a model from a count array with one axis per 4-gram position."""
        bigram_counts = counts.reshape(-1, _NUM_SYMBOLS, _NUM_SYMBOLS).sum(axis=0)
        is_rare = bigram_counts.diagonal() < _RARE_DOUBLE_THRESHOLD * bigram_counts.sum(
            axis=1
        )
        rarely_doubled = "".join(
            letter for letter in ascii_lowercase if is_rare[_ASCII_SYMBOLS[letter]]
        )
        return cls(
            -np.log(_smooth_witten_bell(counts)).astype(np.float32).ravel(),
            rarely_doubled,
        )

    def restore(self, text: str) -> str:
        """Normalize and lowercase ``text``, then replace each suspicious segment with its most likely decoding."""
        rare_double_patterns = (
            [re.compile(rf"([{self.rarely_doubled}])\1")] if self.rarely_doubled else []
        )
        segments = _split_suspicious_segments(
            _normalize_text(text), *rare_double_patterns
        )
        segments[1::2] = map(self._recall_or_decode, segments[1::2])
        return "".join(segments)

    def _recall_or_decode(self, segment: str) -> str:
        if len(self._decoded) > _SEGMENT_CACHE_SIZE:
            self._decoded.clear()
        decoded = self._decoded.get(segment) or self.decode(segment)
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self._decoded[segment] = decoded
        return decoded

    def decode(self, segment: str) -> str:
        """Return the lowest-cost Viterbi decoding of ``segment``, assuming a word boundary at each end."""
        get_ngram_cost = self.costs.item
        states = {_BREAK: (0.0, None)}
        for candidates in chain(
            build_lattice(segment, self.rarely_doubled), [[(" ", 0.0)]]
        ):
            next_states = {}
            for candidate, channel_cost in candidates:
                symbol = (
                    _BYTE_SYMBOLS.item(min(ord(candidate), 255))
                    if candidate.strip(SEPARATORS)
                    else _BREAK
                )
                for context, (cost, path) in states.items():
                    cost += channel_cost
                    if candidate and (ngram := context * _NUM_SYMBOLS + symbol):
                        cost += get_ngram_cost(ngram)
                        context = _BREAK if symbol == _BREAK else ngram % _NUM_CONTEXTS
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = (cost, (path, candidate))
            states = next_states
        backtrace, (_, path) = [], min(states.values(), key=lambda state: state[0])
        while path:
            path, candidate = path
            backtrace.append(candidate)
        return "".join(reversed(backtrace[1:]))


def with_restored_text(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add a ``restored_text`` column with the deobfuscated text. Null text yields an empty string."""

    @arrow_udf("string")
    def restore(texts: pa.Array) -> pa.Array:
        return pa.array(map(deobfuscator.restore, iter_texts(texts)), pa.string())

    return docs.withColumn("restored_text", restore(encode_utf8("text")))


def build_lattice(
    segment: str, rarely_doubled: str = ""
) -> Iterator[list[tuple[str, float]]]:
    """Yield ``(candidate, cost)`` pairs for each glyph or run of separators. An empty candidate is a deletion.

    A glyph is a repeat if it can represent the same letter as the previous glyph, ignoring separators, so ``o 0 o``
    may collapse to one letter. A common double letter can be collapsed only if the segment has other repeats.
    """
    gap_counts = Counter(_LETTER_SPACING_RE.findall(segment))
    letter_spacing = max(gap_counts, key=gap_counts.get, default=None)
    letter_sets = (
        set(glyph + _get_homoglyph_letters(glyph))
        for glyph in segment
        if glyph not in SEPARATORS
    )
    is_repeat = [
        False,
        *(bool(previous & current) for previous, current in pairwise(letter_sets)),
        False,
    ]
    position = 0
    has_multiple_repeats = sum(is_repeat) > 1
    for gap, glyph in map(re.Match.groups, _GAP_OR_GLYPH_RE.finditer(segment)):
        if gap:
            yield _get_gap_candidates(gap, letter_spacing)
            continue
        candidates = [
            (glyph, 0.0),
            *[(letter, _HOMOGLYPH_COST) for letter in _get_homoglyph_letters(glyph)],
        ]
        if is_repeat[position] and (
            is_repeat[position - 1]
            or is_repeat[position + 1]
            or glyph in rarely_doubled
        ):
            candidates.append(("", _DROPPED_REPEAT_COST))
        elif is_repeat[position] and has_multiple_repeats:
            candidates.append(("", _COLLAPSED_DOUBLE_COST))
        position += 1
        yield candidates


def _get_homoglyph_letters(glyph: str) -> str:
    return HOMOGLYPHS.get(glyph) or NON_LATIN_HOMOGLYPHS.get(glyph, "")


def _get_gap_candidates(
    gap: str, letter_spacing: str | None
) -> list[tuple[str, float]]:
    if gap == letter_spacing:
        return [(gap, _KEPT_SPACING_COST), ("", 0.0)]
    return [
        (gap, 0.0),
        ("", _DROPPED_GAP_COST),
        *[(vowel, _MASKED_VOWEL_COST) for vowel in _VOWELS if gap == _MASK],
    ]


def _normalize_text(text: str) -> str:
    """Remove invisible characters, apply NFKC to normalize full-width, circled or bold letters, and lowercase."""
    return (
        text
        if text.isascii()
        else unicodedata.normalize("NFKC", _INVISIBLE_CHAR_RE.sub("", text))
    ).lower()


def _split_suspicious_segments(text: str, *extra_patterns: re.Pattern) -> list[str]:
    """Split ``text`` at word boundaries into alternating clean and suspicious segments, with clean ones at each end."""
    segments = []
    cursor = 0
    reversed_text = text[::-1]
    patterns = (*_OBFUSCATION_REGEXES, *extra_patterns)
    for start, end in sorted(
        match.span() for pattern in patterns for match in pattern.finditer(text)
    ):
        if end <= cursor:
            continue
        if start > cursor:
            start = (
                len(text)
                - _REST_OF_WORD_RE.match(
                    reversed_text, len(text) - start, len(text) - cursor
                ).end()
            )
        end = _REST_OF_WORD_RE.match(text, end).end()
        segment = text[max(start, cursor) : end].rstrip("!")
        if segments and start <= cursor:
            segments[-1] += segment
        elif any(map(str.isalpha, segment)):
            segments += [text[cursor:start], segment]
        else:
            continue
        cursor = max(start, cursor) + len(segment)
    return [*segments, text[cursor:]]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in a partition. The context resets at each word, so counts do not depend on row order."""
    counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER, np.int64)
    for data, _ in (chunk for batch in batches for chunk in iter_byte_chunks(batch[0])):
        clean_text = " ".join(
            _split_suspicious_segments(
                _normalize_text(data.tobytes().decode(errors="replace"))
            )[::2]
        )
        encoded = np.frombuffer(f"{' ' * _NGRAM_ORDER}{clean_text}".encode(), np.uint8)
        symbols = _BYTE_SYMBOLS[encoded[(encoded & 0xC0) != 0x80]]
        ngrams = symbols
        for _ in range(_NGRAM_ORDER - 1):
            ngrams = ngrams[:-1] * (symbols[:-1] != _BREAK) * _NUM_SYMBOLS + symbols[1:]
            symbols = symbols[1:]
        counts += np.bincount(ngrams, minlength=len(counts))
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch(
        {"gram": observed_ngrams.astype(np.int32), "count": counts[observed_ngrams]}
    )


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities of the last axis, conditioned on the other axes.

    Contexts with more distinct continuations give more weight to the lower-order model.
    """
    lower_order_probs = (
        _smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _NUM_SYMBOLS
    )
    num_continuations = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + num_continuations * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + num_continuations
    )
