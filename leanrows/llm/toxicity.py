"""Toxicity scoring on deobfuscated text.

The model learns *cues* from labelled documents: words and prefixes, in any language, that are far more frequent in
toxic documents than in clean ones. It also learns the false positives that only share a prefix with a cue. A document
is scored by its highest-weighted sliding window of words, so a toxic passage is not diluted by a long text, and
isolated cues that are far apart do not accumulate.
"""

import math
import re
from collections import Counter
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from leanrows.llm.arrays import iter_texts, sigmoid, encode_utf8
from leanrows.llm.deobfuscation import Deobfuscator
from leanrows.llm.sampling import SampleLimits, collect_training_sample

_WORD_RE = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = range(3, 9)
_SEGMENT_WORDS = 200

# A cue must appear in _MIN_DOCUMENTS toxic documents, at _MIN_LIFT times its rate in clean ones, with a
# log-likelihood ratio that exceeds the log of the number of candidate stems by _EVIDENCE_MARGIN. Each document
# contributes at most _MAX_USES occurrences per stem.
_MIN_DOCUMENTS = 3
_MIN_LIFT = 20
_EVIDENCE_MARGIN = 6.0
_MAX_USES = 3
# Prefer a longer stem if it has this fraction of the shorter stem's log-likelihood ratio, to reduce false positives.
_NEARLY_ALL = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """Cue weights and a logistic regression that maps a window's total weight to a probability."""

    deobfuscator: Deobfuscator
    cues: dict[str, float]
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        seed: int = 42,
    ) -> "ToxicityModel":
        """Fit the character model on all of ``docs`` and learn cues from a sample of the labelled documents.

        ``labels`` has ``doc_id`` and ``label``, 1 for toxic and 0 for clean. If either class is missing, no cues are
        learned and every text gets the same score: 0.5 if there are no examples at all.
        """
        deobfuscator = Deobfuscator.fit(docs)
        examples = collect_training_sample(docs, labels, limits, seed)
        deobfuscated = [deobfuscator.restore(text) for text, _ in examples]
        is_toxic = np.array([label == 1 for _, label in examples], bool)
        toxic_texts, clean_texts = (
            [deobfuscated[index] for index in np.flatnonzero(mask)]
            for mask in (is_toxic, ~is_toxic)
        )
        model = cls(
            Deobfuscator(deobfuscator.costs, deobfuscator.rarely_doubled),
            _learn_cue_weights(toxic_texts, clean_texts),
        )
        slope, intercept = _fit_logistic_regression(
            np.array([model.worst_stretch(text) for text in deobfuscated]), is_toxic
        )
        return replace(model, slope=slope, intercept=intercept)

    def probability(self, text: str) -> float:
        """Return the probability that ``text`` is toxic."""
        return float(
            sigmoid(
                self.slope * self.worst_stretch(self.deobfuscator.restore(text))
                + self.intercept
            )
        )

    def worst_stretch(self, deobfuscated_text: str) -> float:
        """Return the maximum total cue weight in any 200-word window."""
        words = _WORD_RE.findall(deobfuscated_text)
        cue_prefixes = self._openings
        positions = [
            position
            for position, word in enumerate(words)
            if word[: _STEM_LENGTHS[0]] in cue_prefixes
        ]
        weights = [
            _get_word_weight(words[position], self.cues) for position in positions
        ]
        cumulative_weights = np.concatenate([[0.0], np.cumsum(weights)])
        window_ends = np.searchsorted(
            positions, np.array(positions, np.int64) + _SEGMENT_WORDS
        )
        return float(
            (cumulative_weights[window_ends] - cumulative_weights[:-1]).max(initial=0.0)
        )

    @cached_property
    def _openings(self) -> frozenset[str]:
        return _openings(self.cues)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 to every row. Null and empty texts score the same as text with no cues."""
    return docs.withColumn("toxicity", _toxicity_score(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and including duplicates."""
    return docs.filter(_toxicity_score(model) < threshold)


def _toxicity_score(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.probability, iter_texts(texts)), pa.float64())

    return toxicity(encode_utf8("text"))


def _get_stems(word: str) -> list[str]:
    """Return the whole word with a trailing space, followed by its prefixes, longest first."""
    return [
        word + " ",
        *[word[:length] for length in reversed(_STEM_LENGTHS) if length < len(word)],
    ]


def _openings(cues: Iterable[str]) -> frozenset[str]:
    """Return the shortest prefix of each cue, used to filter out most words with a single lookup."""
    return frozenset(cue[: _STEM_LENGTHS[0]].rstrip() for cue in cues)


def _get_word_weight(word: str, cues: Mapping[str, float]) -> float:
    """Return the whole-word cue weight, falling back to the maximum prefix weight."""
    whole_word, *prefixes = _get_stems(word)
    return (
        cues[whole_word]
        if whole_word in cues
        else max((cues.get(stem, 0.0) for stem in prefixes), default=0.0)
    )


def _get_inflection_stem(whole_word: str) -> str:
    """Return the stem that matches suffixed forms of ``whole_word``."""
    return whole_word.rstrip()[: _STEM_LENGTHS[-1]]


def _count_stems(
    texts: Iterable[str], vocabulary: Container[str] | None = None
) -> tuple[Counter, Counter, int]:
    """Return document frequencies and capped counts per stem, and the total word count. Words count once per text."""
    doc_freqs = Counter()
    stem_counts = Counter()
    total_words = 0
    for text in texts:
        words = set(_WORD_RE.findall(text))
        doc_stems = Counter(
            stem
            for word in words
            for stem in _get_stems(word)
            if vocabulary is None or stem in vocabulary
        )
        doc_freqs.update(doc_stems.keys())
        stem_counts.update(
            stem
            for stem, count in doc_stems.items()
            for _ in range(1, min(count, _MAX_USES))
        )
        total_words += len(words)
    stem_counts.update(doc_freqs)
    return doc_freqs, stem_counts, total_words


def _learn_cue_weights(
    toxic_texts: Sequence[str], clean_texts: Sequence[str]
) -> dict[str, float]:
    """Select cues and weight each by the log of its lift in toxic versus clean documents.

    Selection is repeated on the toxic documents not yet covered by any cue. This finds cues in rare languages that
    would not be significant across the full sample. A word used in clean documents has its weight capped by its own
    counts, regardless of which prefixes it matches.
    """
    doc_freqs, toxic_counts, toxic_total = _count_stems(toxic_texts)
    candidates = {stem for stem, count in doc_freqs.items() if count >= _MIN_DOCUMENTS}
    _, clean_counts, clean_total = _count_stems(
        clean_texts, candidates | set(map(_get_inflection_stem, candidates))
    )

    def compute_lift(stem: str, clean_count: int) -> float:
        return toxic_counts[stem] / toxic_total * clean_total / (clean_count + 0.5)

    min_llr = math.log(1 + len(candidates)) + _EVIDENCE_MARGIN
    candidates = {
        stem
        for stem in candidates
        if compute_lift(stem, clean_counts[stem]) >= _MIN_LIFT
    }
    cues, uncovered_docs = {}, [
        _count_stems([text], candidates)[1:] for text in toxic_texts
    ]
    while True:
        occurrences, total_words = Counter(), sum(
            num_words for _, num_words in uncovered_docs
        )
        for doc_stems, _ in uncovered_docs:
            occurrences.update(doc_stems)
        llr_scores = {
            stem: _log_likelihood_ratio(
                occurrences[stem], total_words, clean_counts[stem], clean_total
            )
            for stem in occurrences
        }
        new_cues = _select_most_specific_stems(
            {stem: score for stem, score in llr_scores.items() if score >= min_llr}
        )
        if not new_cues:
            break
        cues |= {
            stem: math.log(compute_lift(stem, clean_counts[stem]))
            for stem in sorted(new_cues)
        }
        uncovered_docs = [
            (doc_stems, num_words)
            for doc_stems, num_words in uncovered_docs
            if doc_stems.keys().isdisjoint(cues)
        ]

    cues = _propagate_weights_to_inflections(cues, clean_counts)
    for word, occurrences in _find_false_positive_words(clean_texts, cues).items():
        cues[f"{word} "] = min(
            _get_word_weight(word, cues),
            math.log(max(1.0, compute_lift(f"{word} ", occurrences))),
        )
    return cues


def _propagate_weights_to_inflections(
    cues: Mapping[str, float], clean_counts: Counter
) -> dict[str, float]:
    """Give whole-word cues their maximum stem weight, and extend it to inflections unless clean texts use them."""
    word_weights = {
        cue: max(cues.get(stem, 0.0) for stem in _get_stems(cue.rstrip()))
        for cue in cues
        if cue.endswith(" ")
    }
    base_words = sorted(
        (
            word
            for word in word_weights
            if clean_counts[_get_inflection_stem(word)] <= clean_counts[word]
        ),
        key=word_weights.get,
    )
    return {
        **{_get_inflection_stem(word): word_weights[word] for word in base_words},
        **cues,
        **word_weights,
    }


def _find_false_positive_words(
    clean_texts: Sequence[str], cues: Mapping[str, float]
) -> dict[str, int]:
    """Return words that match a cue but appear in several clean documents, with their document frequencies."""
    cue_prefixes = _openings(cues)
    doc_freqs = Counter(
        word
        for text in clean_texts
        for word in set(_WORD_RE.findall(text))
        if word[: _STEM_LENGTHS[0]] in cue_prefixes
    )
    return {
        word: count
        for word, count in doc_freqs.items()
        if count >= _MIN_DOCUMENTS and _get_word_weight(word, cues)
    }


def _select_most_specific_stems(llr_scores: dict[str, float]) -> set[str]:
    prefix_pairs = [
        (stem, longer)
        for longer in llr_scores
        for stem in _get_stems(longer.rstrip())[1:]
    ]
    redundant_stems = {
        stem
        for stem, longer in prefix_pairs
        if llr_scores[longer] >= _NEARLY_ALL * llr_scores.get(stem, 0.0)
    }
    return llr_scores.keys() - redundant_stems


def _log_likelihood_ratio(
    toxic_count: int, toxic_total: int, clean_count: int, clean_total: int
) -> float:
    """Compute Dunning's log-likelihood ratio (LLR) for separate toxic and clean rates versus a pooled rate."""
    pooled_rate = (toxic_count + clean_count) / (toxic_total + clean_total)
    observed = ((toxic_count, toxic_total), (clean_count, clean_total))
    return sum(
        count * math.log(count / (pooled_rate * total))
        for count, total in observed
        if count
    )


def _fit_logistic_regression(
    scores: np.ndarray, is_toxic: np.ndarray, num_iterations: int = 50
) -> tuple[float, float]:
    """Fit a logistic regression slope and intercept. L2 regularization keeps them finite for separable classes."""
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    l2_penalty = np.diag([1.0, 0.1])
    coefficients = np.zeros(2)
    for _ in range(num_iterations):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
            + l2_penalty
        )
        coefficients -= np.linalg.solve(
            hessian,
            design_matrix.T @ (probabilities - is_toxic) + l2_penalty @ coefficients,
        )
    return float(coefficients[0]), float(coefficients[1])
