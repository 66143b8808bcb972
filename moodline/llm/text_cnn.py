"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, implemented in NumPy.

Each word vector is the sum of two hashed embeddings, one for the word and one for its prefix, so
inflected forms share parameters. Convolution filters of several widths are max-pooled over the
whole text and fed to a logistic output layer. Max pooling cannot distinguish one borderline word in
a long text from sustained abuse, so the output layer also receives the mean word vector.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from moodline.llm.blocks import (
    from_byte_buffers,
    block_slices,
    to_byte_buffers,
    hash_words,
    lengths_to_offsets,
    split_words,
)

_POSITIONS_PER_BATCH = 2**13
_TOKENIZE_BATCH_BYTES = 2 * 2**20
# The mean vector is scaled to a sum over this many words before tanh is applied.
_DENSITY_WORDS = 20
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)


@dataclass(frozen=True)
class CnnSettings:
    """Hyperparameters. Buckets with fewer than `min_uses` training occurrences embed as zero."""

    buckets: int = 2**30
    stem_chars: int = 5
    min_uses: int = 2
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    batch_texts: int = 32
    steps: int = 500
    learning_rate: float = 0.03
    embedding_rate: float = 0.03
    word_dropout: float = 0.1
    seed: int = 0


class _Tokens(NamedTuple):
    """Concatenated, left-padded texts. Each code indexes `buckets`, or is -1 for padding."""

    buckets: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


class TextCnn:
    """Binary CNN text classifier. Use `fit` to create a trained model."""

    def __init__(
        self, settings: CnnSettings, stored_buckets: np.ndarray, evidence: np.ndarray
    ):
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._settings = settings
        self._buckets = stored_buckets
        self._embeddings = np.zeros(
            (len(stored_buckets) + 1, settings.dimensions), np.float32
        )
        self._embeddings[:-1, 0] = evidence
        # All filters are zero-padded to the maximum width.
        positions = np.repeat(np.arange(widths.max()), settings.dimensions)
        self._within_width = positions[:, None] < widths
        self._filters = rng.normal(0, 0.3, self._within_width.shape).astype(np.float32)
        self._filters *= self._within_width
        self._filter_bias = np.full(len(widths), 0.01, np.float32)
        self._output = np.zeros(len(widths) + settings.dimensions, np.float32)
        self._output_bias = np.zeros(1, np.float32)

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, settings: CnnSettings) -> Self:
        """Train on 0/1 labels with class-balanced sampling. With no data, every score is 0.5."""
        tokens = _tokenize_in_blocks(texts, settings)
        model = cls(settings, *_bucket_evidence(tokens, labels, settings.min_uses))
        if len(labels):
            model._train(tokens, labels)
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        tokens = _tokenize(texts, self._settings)
        vectors = self._embeddings[self._rows(tokens.buckets)].sum(axis=1)
        width = max(self._settings.widths)
        codes = np.append(tokens.codes, np.full(width - 1, -1))
        max_pooled = np.full((len(texts), len(self._filter_bias)), -np.inf, np.float32)
        sums = np.zeros((len(texts), self._settings.dimensions))
        for start in range(0, len(tokens.codes), _POSITIONS_PER_BATCH):
            stop = min(start + _POSITIONS_PER_BATCH, len(tokens.codes))
            chunk = vectors.take(codes[start : stop + width - 1], axis=0)
            activations = self._filters.T @ self._windows(chunk).T
            first_text = np.searchsorted(tokens.offsets, start, side="right") - 1
            text_slice = slice(first_text, np.searchsorted(tokens.offsets, stop))
            starts = np.maximum(tokens.offsets[text_slice] - start, 0)
            chunk_max = np.maximum.reduceat(activations, starts, axis=1).T
            max_pooled[text_slice] = np.maximum(max_pooled[text_slice], chunk_max)
            sums[text_slice] += np.add.reduceat(chunk[: stop - start], starts)
        return self._classify(max_pooled, sums / np.diff(tokens.offsets)[:, None])[1]

    def _train(self, tokens: _Tokens, labels: np.ndarray) -> None:
        """Train dense weights with Adam. Embeddings use SGD to keep rare-word updates small."""
        settings = self._settings
        rng = np.random.default_rng(self._settings.seed)
        rows = self._rows(tokens.buckets)
        sample_weights = 1 / np.bincount(labels)[labels]
        shape = (settings.steps, settings.batch_texts)
        batches = rng.choice(
            len(labels), shape, p=sample_weights / sample_weights.sum()
        )
        params = (self._filters, self._filter_bias, self._output, self._output_bias)
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step, batch in enumerate(batches, start=1):
            texts = (
                tokens.codes[tokens.offsets[i] : tokens.offsets[i + 1]] for i in batch
            )
            argmax_rows, mean_pooled = map(
                np.stack, zip(*(self._pool(t, rows, rng) for t in texts))
            )
            vector_grads, grads = self._gradients(
                argmax_rows, mean_pooled, labels[batch]
            )
            decay = 1 - (step - 1) / settings.steps
            update = -decay * settings.embedding_rate * vector_grads[..., None, :]
            np.add.at(self._embeddings, argmax_rows, update)
            self._embeddings[-1] = 0
            for param, grad, exp_avg, exp_avg_sq in zip(
                params, grads, exp_avgs, exp_avg_sqs
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
                scale = np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8
                param -= (
                    decay * settings.learning_rate * exp_avg / (1 - 0.9**step) / scale
                )

    def _pool(
        self, codes: np.ndarray, rows: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding rows of each filter's argmax window, and the text's mean vector."""
        width = max(self._settings.widths)
        dropped = (rng.random(len(codes)) < self._settings.word_dropout) & (codes >= 0)
        text_rows = rows.take(
            np.append(codes[~dropped], np.full(width - 1, -1)), axis=0
        )
        vectors = np.add(
            *(self._embeddings.take(indices, axis=0) for indices in text_rows.T)
        )
        argmax = (self._filters.T @ self._windows(vectors).T).argmax(axis=1)
        return text_rows[argmax[:, None] + np.arange(width)], vectors.sum(
            axis=0
        ) / np.sum(~dropped)

    def _gradients(
        self, argmax_rows: np.ndarray, mean_pooled: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return mean log loss gradients. Embedding gradients flow only through max pooling."""
        vectors = self._embeddings[argmax_rows].sum(axis=-2)
        windows = vectors.reshape(*argmax_rows.shape[:2], -1)
        max_pooled = np.einsum("tfw,wf->tf", windows, self._filters)
        features, scores = self._classify(max_pooled, mean_pooled)
        errors = ((scores - labels) / len(labels)).astype(np.float32)
        pool_grads = (np.outer(errors, self._output) * (features > 0))[
            :, : max_pooled.shape[1]
        ]
        filter_grads = np.einsum("tfw,tf->wf", windows, pool_grads) * self._within_width
        vector_grads = (pool_grads[..., None] * self._filters.T).reshape(vectors.shape)
        return vector_grads, (
            filter_grads,
            pool_grads.sum(axis=0),
            errors @ features,
            errors.sum(),
        )

    def _classify(
        self, max_pooled: np.ndarray, mean_pooled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = [
            np.maximum(max_pooled + self._filter_bias, 0),
            np.tanh(_DENSITY_WORDS * mean_pooled),
        ]
        features = np.hstack(pooled, dtype=np.float64)
        return features, np.exp(
            -np.logaddexp(0, -features @ self._output - self._output_bias)
        )

    def _windows(self, vectors: np.ndarray) -> np.ndarray:
        views = sliding_window_view(vectors.ravel(), len(self._filters))
        return np.ascontiguousarray(views[:: self._settings.dimensions])

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        """Map each word to its embedding rows and append a padding entry. Row -1 is all zeros."""
        indices = np.searchsorted(self._buckets, buckets)
        is_stored = np.append(self._buckets, -1)[indices] == buckets
        return np.vstack([np.where(is_stored, indices, -1), [-1, -1]])


def _tokenize_in_blocks(texts: pa.Array, settings: CnnSettings) -> _Tokens:
    """Tokenize in blocks to limit memory use. A word gets a separate code in each block."""
    blocks = [slice(0, 0), *block_slices(texts, _TOKENIZE_BATCH_BYTES)]
    parts = [_tokenize(texts[block], settings) for block in blocks]
    for part, code_offset in zip(
        parts, lengths_to_offsets([len(part.buckets) for part in parts])
    ):
        part.codes[part.codes >= 0] += code_offset
    buckets, codes, offsets = zip(*parts)
    lengths = np.concatenate([np.diff(block_offsets) for block_offsets in offsets])
    return _Tokens(
        np.concatenate(buckets), np.concatenate(codes), lengths_to_offsets(lengths)
    )


def _tokenize(texts: pa.Array, settings: CnnSettings) -> _Tokens:
    data, offsets = to_byte_buffers(texts)
    words = split_words(
        from_byte_buffers(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.large_utf8())
    )
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, "¡¿«»‘’‚“”„…–—"))
    stems = pc.utf8_slice_codeunits(
        normalized, 0, settings.stem_chars
    ).dictionary_encode()
    stem_hashes = hash_words(stems.dictionary, seed=1)[stems.indices.to_numpy()]
    buckets = np.column_stack([hash_words(normalized), stem_hashes]) % settings.buckets
    # Left-pad each text so that convolution windows from the previous text cannot overlap it.
    padding = max(settings.widths)
    codes = np.insert(
        words.codes, np.repeat(lengths_to_offsets(words.per_text)[:-1], padding), -1
    )
    return _Tokens(
        buckets.astype(np.int64), codes, lengths_to_offsets(words.per_text + padding)
    )


def _bucket_evidence(
    tokens: _Tokens, labels: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets to store and their class association, weighted by significance.

    Each word counts once per text. Initializing one embedding dimension with this score helps max
    pooling find discriminative words when there are few labelled texts.
    """
    doc_freq = np.zeros((2, len(tokens.buckets) + 1))
    for label, codes in zip(labels, np.split(tokens.codes, tokens.offsets[1:])):
        doc_freq[label, codes] += 1
    buckets, inverse = np.unique(tokens.buckets.ravel(), return_inverse=True)
    negatives, positives = (
        np.bincount(inverse, counts[:-1].repeat(2)) for counts in doc_freq
    )
    total = negatives + positives
    prior = (positives.sum() + 1) / (total.sum() + 2)
    p_pos = np.clip(positives / total, 1e-9, 1 - 1e-9)
    divergence = p_pos * np.log(p_pos / prior) + (1 - p_pos) * np.log(
        (1 - p_pos) / (1 - prior)
    )
    # Among n buckets, chance alone gives a log likelihood ratio of up to about log(n).
    significance = total * divergence - np.log(len(buckets) + 1)
    evidence = 3 * (p_pos - prior) * np.exp(-np.logaddexp(0, -significance))
    return buckets[total >= min_count], evidence[total >= min_count]
