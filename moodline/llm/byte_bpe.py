"""A byte-level BPE tokenizer that can merge independently encoded chunks."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding

from moodline.llm.blocks import to_byte_buffers

# Initial number of tokens to re-encode on each side of a chunk boundary. The outer half must be
# unchanged, which covers more than the few characters of context the split pattern uses.
INITIAL_BOUNDARY_WINDOW = 32

# Byte-level pre-tokenization pattern. Long whitespace is matched in chunks to limit regex stack use.
_SPLIT_PATTERN = r"(?:'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{256})*\s+(?!\S)|\s+"


class ByteBpe:
    """A BPE tokenizer loaded from a `tokenizers` JSON file. It must be byte-level and lossless.

    Merges are applied by `tiktoken`, which produces the same token ids about six times as fast.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_lossless(config, path)
        pieces = _token_bytes(config)
        self._pieces = pa.array(pieces, pa.large_binary())
        self._starts_character = np.array([piece[0] & 0xC0 != 0x80 for piece in pieces])
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._first_reach = max(
            [
                INITIAL_BOUNDARY_WINDOW,
                *(2 * len(token.encode()) for token in self._special),
            ]
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_encoding"
        }

    @cached_property
    def _encoding(self) -> Encoding:
        ranked_pieces = enumerate(self._pieces.to_pylist())
        ranks = {
            piece: rank
            for rank, piece in ranked_pieces
            if rank not in self._special.values()
        }
        return Encoding(
            "byte_bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all").view(
            np.int32
        )

    def decode(self, ids: np.ndarray | pa.Array) -> str:
        """Decode token ids to text, replacing invalid UTF-8 with U+FFFD."""
        return str(
            to_byte_buffers(self._pieces.take(ids))[0], "utf-8", errors="replace"
        )

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Recursively merge consecutive encoded chunks into the token ids of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two chunks, re-encoding a growing boundary window until its margins are unchanged.

        A sequence is a valid BPE encoding if and only if every adjacent token pair is, so tokens
        beyond an unchanged margin cannot change. In the worst case the window covers the full text.
        """
        radius = self._first_reach
        while True:
            start = self._character_boundary(left, max(len(left) - radius, 0), step=-1)
            stop = self._character_boundary(right, min(radius, len(right)), step=1)
            reencoded = self.encode(
                self.decode(np.concatenate([left[start:], right[:stop]]))
            )
            margin = radius // 2
            left_matches = start == 0 or np.array_equal(
                reencoded[:margin], left[start:][:margin]
            )
            right_matches = stop == len(right) or np.array_equal(
                reencoded[-margin:], right[:stop][-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], reencoded, right[stop:]])
            radius *= 2

    def _character_boundary(self, ids: np.ndarray, position: int, step: int) -> int:
        while 0 < position < len(ids) and not self._starts_character[ids[position]]:
            position += step
        return position


def _check_lossless(config: dict, path: str | Path) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
        any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        ),
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that keeps its text unchanged"
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError(f"the ids in {path} do not follow the order of its merges")


def _token_bytes(config: dict) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id.

    The vocabulary stores printable bytes as is and maps the rest to code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable)), start=0x100)
    )
    vocabulary = config["model"]["vocab"].items()
    pieces = {
        token_id: token.translate(unicode_to_byte).encode("latin-1")
        for token, token_id in vocabulary
    }
    pieces |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [pieces[token_id] for token_id in range(len(pieces))]
