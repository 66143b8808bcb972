"""Utilities for splitting Arrow text batches into size-bounded blocks and tokenizing them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Intermediate arrays for a block of this size use about 100 MB.
BLOCK_BYTES = 8 * 2**20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of several texts, in order. `codes` indexes into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of similar byte size, each exceeding `block_bytes` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    if len(end_offsets):
        target_offsets = np.linspace(
            0, end_offsets[-1], 1 + -(-end_offsets[-1] // block_bytes)
        )
        boundaries = np.unique(
            np.searchsorted(end_offsets, target_offsets, side="right")
        )
        yield from (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks based on the byte size of its `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in block_slices(batch["text"], block_bytes)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    word_counts = segment_sums(is_word, token_lists.value_lengths().to_numpy())
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, mapping each original index to its new position."""
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of `values`. Empty segments sum to zero."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    nonempty = lengths > 0
    sums[nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][nonempty], dtype=sums.dtype
    )
    return sums


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and zero-based offsets of a string or binary array."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from data and offsets. Inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
