"""Hierarchical language identification: predict the language family, then the language within it.

Both steps use one-vs-one voting among linear support vector machines (SVMs) over hashed byte n-grams.
The SVM for two related languages is trained on those two alone, so its weights focus on what distinguishes them.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from leanrows.limits import BROADCAST_BYTES
from leanrows.llm.arrays import iter_texts, sigmoid, encode_utf8
from leanrows.llm.sampling import SampleLimits, collect_training_sample
from leanrows.llm.tables import pack_row, unpack_row

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indic": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayic": "id ms",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}

_FEATURE_BITS = 14
_BYTES_PER_SVM = 4 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

_SVM_PENALTY = 4.0
_EPOCHS = 8
_EXCERPT_WORDS = 8
# Scaled so that a margin of 1 gives a confidence of 0.95.
_CONFIDENCE_PER_MARGIN = 3.0


class _SparseVector(NamedTuple):
    """An L2-normalized sparse vector."""

    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class _Tournament:
    """One-vs-one classifier with an SVM per class pair. A positive margin is a vote for the pair's first class."""

    classes: tuple[str, ...]
    pairs: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Mapping[str, Sequence[_SparseVector]], rng: np.random.Generator
    ) -> "_Tournament":
        classes = tuple(sorted(examples))
        pairs = np.array(list(combinations(range(len(classes)), 2)), np.int64).reshape(
            -1, 2
        )
        weights = np.zeros((1 << _FEATURE_BITS, len(pairs)), np.float32)
        for pair_index, (first, second) in enumerate(pairs):
            weights[:, pair_index] = _fit_svm(
                examples[classes[first]], examples[classes[second]], rng
            )
        return cls(classes, pairs, weights)

    def winner(self, features: _SparseVector) -> tuple[str, float]:
        """Return the class with the most votes and a confidence based on its minimum margin, which also breaks ties."""
        margins = np.full((len(self.classes),) * 2, np.inf)
        first, second = self.pairs.T
        margins[first, second] = features.values @ self.weights.take(
            features.slots, axis=0
        )
        margins[second, first] = -margins[first, second]
        _, min_margin, label = max(
            zip(
                (margins > 0).sum(axis=1).tolist(),
                margins.min(axis=1).tolist(),
                self.classes,
            )
        )
        return label, float(sigmoid(_CONFIDENCE_PER_MARGIN * min_margin))


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family. Each pairwise SVM uses 64 kB."""

    between: _Tournament
    within: dict[str, _Tournament]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_limits: SampleLimits = SampleLimits(rows=4_000),
        families: Mapping[str, str] = LANGUAGE_FAMILIES,
        seed: int = 42,
    ) -> "LanguageModel":
        """Train on a sample of the labelled documents. ``labels`` has ``doc_id`` and ``label``, a language code.

        Each document contributes its full text and a short random excerpt, so that the model also handles short texts.
        """
        rng = np.random.default_rng(seed)
        family_by_code = {
            code: family for family, codes in families.items() for code in codes.split()
        }
        examples = defaultdict(lambda: defaultdict(list))
        for text, language in collect_training_sample(
            docs, labels, sample_limits, seed
        ):
            family = family_by_code.get(re.split("[-_]", language)[0].lower(), language)
            for training_text in filter(
                _has_letter, [text, _sample_excerpt(text, rng)]
            ):
                examples[family][language].append(_features(training_text))
        num_svms = sum(
            math.comb(len(classes), 2) for classes in [examples, *examples.values()]
        )
        if num_svms * _BYTES_PER_SVM > BROADCAST_BYTES.of(docs.sparkSession):
            raise ValueError(
                f"{num_svms} machines exceed {BROADCAST_BYTES.setting}; put more languages into families"
            )
        family_examples = {
            family: sum(languages.values(), [])
            for family, languages in examples.items()
        }
        language_classifiers = {
            family: _Tournament.fit(languages, rng)
            for family, languages in examples.items()
        }
        return cls(_Tournament.fit(family_examples, rng), language_classifiers)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language of ``text`` and the product of the family and language confidences."""
        if not self.within or not _has_letter(text):
            return UNDETERMINED, 0.0
        features = _features(text)
        family, family_confidence = self.between.winner(features)
        language, language_confidence = self.within[family].winner(features)
        return language, family_confidence * language_confidence


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) columns, predicted from each document's full text.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model had no training data.
    """

    @arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = map(model.predict, iter_texts(texts))
        return pa.array(
            predictions, pa.struct([("language", pa.string()), ("score", pa.float64())])
        )

    scored = pack_row(docs, answer=predict_language(encode_utf8("text")))
    return unpack_row(
        scored, {"lang_pred": col("answer.language"), "lang_score": col("answer.score")}
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(max(1, len(words)))
    return " ".join(words[start : start + rng.integers(1, _EXCERPT_WORDS + 1)])


def _features(text: str) -> _SparseVector:
    """Hash the byte 1- to 4-grams of the lowercased words and return the square roots of their relative frequencies."""
    words = text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    ngrams = [data]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | data[length:])
    counts = np.bincount(np.concatenate(ngrams) * _GOLDEN_RATIO >> (32 - _FEATURE_BITS))
    indices = np.flatnonzero(counts > 0)
    return _SparseVector(
        indices.astype(np.uint16),
        np.sqrt(counts[indices] / counts[indices].sum(), dtype=np.float32),
    )


def _fit_svm(
    positives: Sequence[_SparseVector],
    negatives: Sequence[_SparseVector],
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit a hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008). The space unigram acts as the bias term."""
    examples = [(features, 1) for features in positives] + [
        (features, -1) for features in negatives
    ]
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)).tolist():
            (indices, values), label = examples[i]
            dual = min(
                max(duals[i] + 1 - label * float(weights.take(indices) @ values), 0.0),
                _SVM_PENALTY,
            )
            if dual != duals[i]:
                weights[indices] += (dual - duals[i]) * label * values
                duals[i] = dual
    return weights
