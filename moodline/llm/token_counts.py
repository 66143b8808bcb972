"""Count tokens with a unigram model (Kudo, 2018), using a trie to reuse work on common prefixes."""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Mapping
from math import exp, inf, log1p
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from moodline.llm.blocks import (
    BLOCK_BYTES,
    lengths_to_offsets,
    split_words,
    segment_sums,
    iter_text_blocks,
)
from moodline.llm.columns import text_or_empty

WORD_START = "▁"

# An out-of-vocabulary character scores this much below the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0

# A piece ending at a given position: (length in characters, log probability, token count).
Ending = tuple[int, float, int]


class UnigramVocabulary:
    """Subword pieces and their natural log probabilities. Unknown characters use byte fallback."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = dict(scores)
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> Self:
        """Load a SentencePiece model. BPE models store only ranks, so Zipf weights are used."""
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        return cls(dict(zip(model.id_to_piece(ids), scores.tolist())))

    def advance(self, tail: str) -> tuple[str, list[Ending]]:
        """Return the longest suffix of `tail` that a piece can extend, and pieces ending here."""
        suffixes = [tail[start:] for start in range(len(tail))]
        pieces = (suffix for suffix in suffixes if suffix in self.scores)
        endings = [(len(piece), self.scores[piece], 1) for piece in pieces]
        if tail[-1] not in self.scores:
            endings.append((1, self._unknown_score, len(tail[-1].encode())))
        return (
            next((suffix for suffix in suffixes if suffix in self._prefixes), ""),
            endings,
        )


class Trie(NamedTuple):
    """A trie stored in preorder. A node's parent is the nearest preceding node one level up."""

    symbols: str
    depths: list[int]
    terminals: np.ndarray

    @classmethod
    def of(cls, pre_tokens: pa.Array) -> Self:
        """Build a trie of distinct, non-empty strings. `terminals` holds the last node of each."""
        order = pc.sort_indices(pre_tokens).to_numpy()
        sorted_pre_tokens = pre_tokens.take(order)
        lengths = pc.utf8_length(sorted_pre_tokens).to_numpy()
        offsets = lengths_to_offsets(lengths)
        joined = "".join(sorted_pre_tokens.to_numpy(zero_copy_only=False))
        symbols = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        position = np.arange(len(symbols), dtype=np.int32)
        start = np.repeat(offsets[:-1].astype(np.int32), lengths)
        depth = position - start + 1

        # In sorted order, each string reuses the previous string's nodes up to the first mismatch.
        prev_length = np.repeat(np.insert(lengths, 0, 0)[:-1], lengths)
        differs = (depth > prev_length) | (symbols != symbols[position - prev_length])
        is_new_node = np.maximum.accumulate(np.where(differs, position, -1)) >= start

        terminals = np.empty(len(order), np.int64)
        terminals[order] = np.cumsum(segment_sums(is_new_node, lengths)) - 1
        new_symbols = symbols[is_new_node].tobytes().decode("utf-32-le")
        return cls(new_symbols, depth[is_new_node].tolist(), terminals)

    def segment(
        self, vocabulary: UnigramVocabulary
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the Viterbi token count, Viterbi score and log marginal for each terminal.

        The forward pass visits each node once, regardless of how many pre-tokens share it.
        """
        levels = max(self.depths, default=0) + 1
        tails = [""] * levels
        tokens = [0] * levels
        best = [0.0] * levels
        forward = [0.0] * levels
        transitions: dict[str, tuple[str, list[Ending]]] = {}
        node_tokens = array("q")
        node_best = array("d")
        node_forward = array("d")
        for symbol, depth in zip(self.symbols, self.depths):
            tail = tails[depth - 1] + symbol
            if tail not in transitions:
                transitions[tail] = vocabulary.advance(tail)
            tails[depth], endings = transitions[tail]
            best_score = log_sum = -inf
            for length, score, n_tokens in endings:
                if (path_score := best[depth - length] + score) > best_score:
                    best_score, tokens[depth] = (
                        path_score,
                        tokens[depth - length] + n_tokens,
                    )
                log_prob = forward[depth - length] + score
                log_sum = max(log_sum, log_prob) + log1p(exp(-abs(log_sum - log_prob)))
            best[depth], forward[depth] = best_score, log_sum
            node_tokens.append(tokens[depth])
            node_best.append(best_score)
            node_forward.append(log_sum)
        node_stats = map(np.asarray, (node_tokens, node_best, node_forward))
        return tuple(stat[self.terminals] for stat in node_stats)


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (doc_id, n_pre_tokens, n_tokens, log_probability, log_marginal) per (doc_id, text).

    Text is split on ASCII whitespace into pre-tokens, each prefixed with `WORD_START`. Each gets
    its most probable segmentation, with ties broken by the longer final piece. `log_probability`
    scores that segmentation, while `log_marginal` marginalizes over all segmentations. A separate
    trie is built for each block of `block_bytes`, so memory is bounded and no shuffle is needed.
    The counts do not depend on block boundaries.

    Null and empty texts have zero counts. IDs are passed through, duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    counts_schema = StructType.fromDDL(
        "n_pre_tokens bigint, n_tokens bigint, log_probability double, log_marginal double"
    )
    schema = StructType([docs.schema["doc_id"], *counts_schema])

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            words = split_words(block["text"])
            trie = Trie.of(pc.utf8_replace_slice(words.distinct, 0, 0, WORD_START))
            pre_token_stats = trie.segment(vocabulary)
            sums = [
                segment_sums(stat[words.codes], words.per_text)
                for stat in pre_token_stats
            ]
            yield pa.record_batch(
                [block["doc_id"], words.per_text, *sums], names=schema.names
            )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        count_partition_tokens, schema
    )
