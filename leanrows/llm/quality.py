"""Text quality classifier: a small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks that cover it fully. Each chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer. The resulting features are mean- and max-pooled across chunks
to predict one probability per text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from leanrows.llm.arrays import iter_values, sigmoid, encode_utf8
from leanrows.llm.sampling import SampleLimits, collect_training_sample

_EMBEDDING_DIM = 8
_KERNEL_SIZE = 6
_NUM_FILTERS = 32
_HIDDEN_DIM = 16

# The chunk overlap exceeds the kernel size, so every kernel-sized window is fully contained in some chunk.
_CHUNK_SIZE = 128
_CHUNK_STRIDE = 120
_CHUNK_BATCH_SIZE = 64

# A filter cannot compare two positions, so repetition is encoded in the input: a byte gets a separate token id if it
# ends an n-gram of _REPEAT_NGRAM_BYTES bytes that also occurs up to _REPEAT_LOOKBACK bytes earlier.
_REPEAT_NGRAM_BYTES = 4
_REPEAT_LOOKBACK = 24
_PADDING_ID = 512

_TRAIN_BATCH_SIZE = 32
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1


class _Weights(NamedTuple):
    byte_vectors: np.ndarray
    echo_vector: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A byte-level CNN quality classifier with about 4,000 parameters."""

    weights: _Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        steps: int = 600,
        seed: int = 42,
    ) -> "QualityModel":
        """Train on a sample of the labelled documents. ``labels`` has ``doc_id`` and ``label`` (1 for good, else 0).

        With no training examples, every text scores 0.5.
        """
        return cls.train(
            collect_training_sample(docs, labels, limits, seed), steps, seed
        )

    @classmethod
    def train(
        cls, examples: Sequence[tuple[str, int]], steps: int = 600, seed: int = 42
    ) -> "QualityModel":
        """Minimize the log loss with Adam. Each step samples a few random chunks from each document in the batch."""
        rng = np.random.default_rng(seed)
        weights = _init_weights(rng)
        if not examples:
            return cls(weights)
        doc_chunks = [encode_chunks(text.encode()) for text, _ in examples]
        targets = np.array([label == 1 for _, label in examples], np.float32)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(examples), size=_TRAIN_BATCH_SIZE)
            sampled_chunks = [
                doc_chunks[i][
                    rng.permutation(len(doc_chunks[i]))[: rng.integers(1, 13)]
                ]
                for i in batch
            ]
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            grads = compute_gradient(weights, sampled_chunks, targets[batch])
            for param, grad, first_moment, second_moment in zip(
                weights, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad * grad - second_moment)
                adam_update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
                )
                param -= learning_rate * (adam_update + _WEIGHT_DECAY * param)
        return cls(weights)

    def probability(self, text: bytes) -> float:
        """Return the probability that ``text`` is high quality. Chunks are batched to bound convolution memory."""
        chunks = encode_chunks(text)
        weights = self.weights
        batches = (
            chunks[start : start + _CHUNK_BATCH_SIZE]
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        max_activations = np.concatenate(
            [
                _apply_conv_filters(weights, _extract_patches(weights, batch)).max(
                    axis=0
                )
                for batch in batches
            ]
        )
        features = _compute_chunk_features(weights, max_activations)
        pooled = np.concatenate([features.mean(axis=0), features.max(axis=0)])
        return float(sigmoid(float(pooled @ weights.output + weights.output_bias[0])))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` score from 0 to 1. Null and empty texts are both scored as a single chunk of padding."""

    @arrow_udf("double")
    def score_quality(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.probability(text) for text in iter_values(texts)], pa.float64()
        )

    return docs.withColumn("quality", score_quality(encode_utf8("text")))


def encode_chunks(text: bytes) -> np.ndarray:
    """Return one row of token ids per chunk. The last chunk is right-aligned, so only short texts are padded."""
    token_ids = np.full(max(len(text), _CHUNK_SIZE), _PADDING_ID, np.int16)
    token_ids[: len(text)] = np.frombuffer(text, np.uint8)
    ngrams = np.ndarray(
        max(0, len(text) - _REPEAT_NGRAM_BYTES + 1),
        f"u{_REPEAT_NGRAM_BYTES}",
        text,
        strides=1,
    ).copy()
    is_repeat = np.zeros(len(ngrams), bool)
    for distance in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[distance:] |= ngrams[distance:] == ngrams[:-distance]
    token_ids[np.flatnonzero(is_repeat) + _REPEAT_NGRAM_BYTES - 1] += 256
    last_start = len(token_ids) - _CHUNK_SIZE
    return token_ids[
        np.append(np.arange(0, last_start, _CHUNK_STRIDE), last_start)[:, None]
        + np.arange(_CHUNK_SIZE)
    ]


def _init_weights(rng: np.random.Generator) -> _Weights:
    def sample_normal(rows: int, columns: int, scale: float) -> np.ndarray:
        return (rng.standard_normal((rows, columns)) * scale).astype(np.float32)

    return _Weights(
        byte_vectors=sample_normal(256, _EMBEDDING_DIM, 0.1),
        echo_vector=sample_normal(1, _EMBEDDING_DIM, 0.5),
        filters=sample_normal(
            _KERNEL_SIZE * _EMBEDDING_DIM,
            _NUM_FILTERS,
            (_KERNEL_SIZE * _EMBEDDING_DIM) ** -0.5,
        ),
        hidden=sample_normal(_NUM_FILTERS, _HIDDEN_DIM, _NUM_FILTERS**-0.5),
        hidden_bias=np.full(_HIDDEN_DIM, 0.1, np.float32),
        output=np.zeros(2 * _HIDDEN_DIM, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _extract_patches(weights: _Weights, chunks: np.ndarray) -> np.ndarray:
    """Return each kernel window's concatenated embeddings, indexed by position and chunk. Padding embeds as zeros."""
    byte_embeddings = weights.byte_vectors
    embedding_table = np.concatenate(
        [
            byte_embeddings,
            byte_embeddings + weights.echo_vector,
            np.zeros_like(weights.echo_vector),
        ]
    )
    embedded = embedding_table.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, _KERNEL_SIZE * _EMBEDDING_DIM, axis=1)[
        :, ::_EMBEDDING_DIM
    ]
    return np.ascontiguousarray(windows.swapaxes(0, 1))


def _apply_conv_filters(weights: _Weights, patches: np.ndarray) -> np.ndarray:
    return (patches.reshape(-1, patches.shape[2]) @ weights.filters).reshape(
        *patches.shape[:2], _NUM_FILTERS
    )


def _compute_chunk_features(
    weights: _Weights, max_activations: np.ndarray
) -> np.ndarray:
    return np.maximum(max_activations @ weights.hidden + weights.hidden_bias, 0)


def compute_gradient(
    weights: _Weights, documents: Sequence[np.ndarray], targets: np.ndarray
) -> _Weights:
    """Compute the gradient of the mean log loss over ``documents``, each given as an array of chunks."""
    chunks = np.concatenate(documents)
    chunk_counts = np.array([len(document) for document in documents])
    doc_starts = chunk_counts.cumsum() - chunk_counts
    doc_indices = np.repeat(np.arange(len(documents)), chunk_counts)

    patches = _extract_patches(weights, chunks)
    activations = _apply_conv_filters(weights, patches)
    max_positions = activations.argmax(axis=0)
    max_activations = np.take_along_axis(activations, max_positions[None], axis=0)[0]
    features = _compute_chunk_features(weights, max_activations)
    max_pooled = np.maximum.reduceat(features, doc_starts)
    pooled = np.hstack(
        [np.add.reduceat(features, doc_starts) / chunk_counts[:, None], max_pooled]
    )
    grad_logits = (
        sigmoid(pooled @ weights.output + weights.output_bias) - targets
    ) / len(documents)

    is_max = features == max_pooled[doc_indices]
    max_pool_weights = (
        is_max / np.add.reduceat(is_max, doc_starts, dtype=np.int64)[doc_indices]
    )
    pooling_grad = (
        weights.output[:_HIDDEN_DIM] / chunk_counts[doc_indices, None]
        + weights.output[_HIDDEN_DIM:] * max_pool_weights
    )
    grad_features = grad_logits[doc_indices, None] * pooling_grad * (features > 0)
    grad_max_activations = grad_features @ weights.hidden.T

    # With max pooling, only the patch at each filter's argmax contributes to the loss.
    chunk_indices = np.arange(len(chunks))[:, None]
    patch_token_ids = chunks[
        chunk_indices[..., None], max_positions[..., None] + np.arange(_KERNEL_SIZE)
    ].ravel()
    grad_patches = (grad_max_activations[..., None] * weights.filters.T).reshape(
        -1, _EMBEDDING_DIM
    )
    grad_embeddings = np.column_stack(
        [np.bincount(patch_token_ids, grad, _PADDING_ID + 1) for grad in grad_patches.T]
    )
    return _Weights(
        byte_vectors=grad_embeddings[:256] + grad_embeddings[256:_PADDING_ID],
        echo_vector=grad_embeddings[256:_PADDING_ID].sum(axis=0, keepdims=True),
        filters=np.einsum(
            "cfp,cf->pf", patches[max_positions, chunk_indices], grad_max_activations
        ),
        hidden=max_activations.T @ grad_features,
        hidden_bias=grad_features.sum(axis=0),
        output=pooled.T @ grad_logits,
        output_bias=grad_logits.sum(keepdims=True),
    )
