"""Compute document perplexity under a hierarchical Pitman-Yor model trained on the same corpus.

The corpus is read once and encoded into blocks of tokens. Words are counted, then bigrams, and then
each Gibbs sweep sums the table counts by word. Each aggregation is a shuffle over all blocks.
The model stays distributed: a block receives only the statistics for its own words and bigrams,
and only three totals per sweep are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.blocks import (
    BLOCK_BYTES,
    hash_words,
    invert_permutation,
    split_words,
    segment_sums,
    iter_text_blocks,
)
from moodline.llm.columns import text_or_empty
from moodline.llm.packed_counts import (
    KEYS_PER_SHARD,
    REQUEST_SCHEMA,
    KeySpace,
    sum_by_key,
    pack_varints,
    write_scratch_table,
    unpack_varints,
    map_blocks_with_responses,
)
from moodline.llm.pitman_yor import Dishes, ParentRestaurant, PitmanYor, Seating
from moodline.workspace import IterationMaterializer

_Responses = Mapping[str, pa.Table]


def score_documents(
    docs: DataFrame,
    is_training: Column,
    model: PitmanYor = PitmanYor(),
    block_bytes: int = BLOCK_BYTES,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> DataFrame:
    """Train on the (doc_id, text) rows where `is_training` is true, and score all rows.

    Text is split on ASCII whitespace, with A-Z lowercased, and followed by one end-of-sequence
    (EOS) token, which is also the context of the first word. Words are identified by a 64-bit hash.
    The result has one row per input row:

    - `held_out`, `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (corpus total);
    - `score`, the text's log10 probability with predictions averaged over the sampled seatings,
      and its `perplexity` per token;
    - `base_score`, the log10 probability under an add-one unigram baseline.

    Scores depend on the model's seed, but not on partitions, blocks or shards. A null or empty
    text is a single EOS token. Duplicate rows are trained on and scored once per occurrence. IDs
    are passed through, and other columns are ignored. With no training rows, every score is zero.
    """
    blocks = _encode_blocks(docs, is_training, block_bytes)
    size_aggs = (
        F.zeroifnull(F.sum(name)) for name in ("n_words", "n_tokens", "n_training")
    )
    n_words, n_tokens, n_training = blocks.select(*size_aggs).first()
    encoding = _KeyEncoding(
        *(KeySpace(1 + n_keys // keys_per_shard) for n_keys in (n_words, n_tokens))
    )

    counts = {"words": _count_words(blocks, encoding)}
    vocab_size, id_range = _aggregate_summaries(counts["words"], F.sum, F.max)
    encoding = encoding._replace(id_range=id_range)
    counts["pairs"] = _count_bigrams(blocks, counts, encoding)

    sweeps = _run_gibbs_sampler(
        _assign_dishes_to_blocks(blocks, counts, encoding), encoding, model, vocab_size
    )
    scored = _score(blocks, counts, sweeps, encoding, model)
    normaliser = F.col("n_tokens") * F.log10(F.lit(n_training + vocab_size + 1))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_training).cast("long").alias("train_tokens"),
        (F.col("log_counts") - normaliser).alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


class _KeyEncoding(NamedTuple):
    """Aggregation key spaces. The word count is keyed by hash and assigns the IDs used afterwards."""

    words: KeySpace
    pairs: KeySpace
    id_range: int = 0


class _Block:
    """A block's tokens, stored as indices into its vocabulary, which is sorted by word ID."""

    def __init__(self, row: pa.Table, responses: _Responses, encoding: _KeyEncoding):
        self._answers, self._coding = responses, encoding
        hashes = _word_hashes(row)
        (counts, ids), is_owned = encoding.words.read(responses["words"], hashes)
        order = np.argsort(ids)
        self.ids = ids[order].view(np.uint64)
        self.word_counts = counts[order]
        # Seed random draws from part of the hash, because a word's ID depends on the other words.
        self.seeds = hashes[order] >> 36
        self.owns_word = is_owned[order]
        self.tokens = invert_permutation(order)[unpack_varints(row["tokens"])]
        self.lengths = unpack_varints(row["lengths"])
        self.training = unpack_varints(row["training"])

    def pairs(self) -> np.ndarray:
        """Encode each (previous token, token) bigram as one integer. Every text ends with EOS."""
        return np.roll(self.tokens, 1) * len(self.ids) + self.tokens

    def keys(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the corpus-wide key of each bigram.

        Keys are unique for up to 2**32 words. Beyond that they wrap and collide as rarely as hashes.
        """
        contexts, words = np.divmod(bigrams, len(self.ids))
        return self.ids[contexts] * self._coding.id_range + self.ids[words]

    def dishes(self, distinct_bigrams: np.ndarray) -> tuple[Dishes, np.ndarray]:
        """Return all the block's bigrams with their corpus counts, and a mask of those it owns."""
        keys = self.keys(distinct_bigrams)
        (customers,), is_owned = self._coding.pairs.read(self._answers["pairs"], keys)
        return Dishes(*np.divmod(distinct_bigrams, len(self.ids)), customers), is_owned


def _encode_blocks(docs: DataFrame, is_training: Column, block_bytes: int) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            iter_text_blocks(batches, block_bytes), first_block_id
        ):
            words = split_words(pc.ascii_lower(block["text"]))
            # The EOS token has index 0 and hash 0.
            hashes = np.insert(hash_words(words.distinct), 0, 0)
            tokens = np.insert(words.codes + 1, np.cumsum(words.per_text), 0)
            lengths = words.per_text + 1
            training = block["training"].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                tokens[np.repeat(training, lengths)], minlength=len(hashes)
            )
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "training": pack_varints(training),
                    "lengths": pack_varints(lengths),
                    "tokens": pack_varints(tokens),
                    "hashes": [hashes.tobytes()],
                    "counts": pack_varints(counts),
                    "n_words": [len(hashes)],
                    "n_tokens": [len(tokens)],
                    "n_training": [counts.sum()],
                }
            )

    training_col = F.coalesce(is_training, F.lit(False)).alias("training")
    schema = f"""
        block bigint, doc_ids array<{docs.schema["doc_id"].dataType.simpleString()}>,
        training binary, lengths binary, tokens binary, hashes binary, counts binary,
        n_words bigint, n_tokens bigint, n_training bigint"""
    texts = docs.select("doc_id", text_or_empty().alias("text"), training_col)
    return write_scratch_table(texts.mapInArrow(encode_partition, schema))


def _count_words(blocks: DataFrame, encoding: _KeyEncoding) -> DataFrame:
    """Return (training count, ID) per word, with a (vocabulary size, ID range) summary per shard."""

    def build_request(row: pa.Table) -> pa.Table:
        return encoding.words.offer(
            _block_id(row), _word_hashes(row), unpack_varints(row["counts"])[:, None]
        )

    def build_response(
        shard: int, _: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, list[int]]:
        ids = np.arange(len(totals)) * encoding.words.shards + shard
        return np.column_stack([totals, ids]), [np.count_nonzero(totals), ids[-1] + 1]

    return sum_by_key(
        _build_requests(blocks.select("block", "hashes", "counts"), build_request),
        build_response,
    )


def _count_bigrams(
    blocks: DataFrame, counts: Mapping[str, DataFrame], encoding: _KeyEncoding
) -> DataFrame:
    def build_request(row: pa.Table, responses: _Responses) -> pa.Table:
        block = _Block(row, responses, encoding)
        flagged = np.sort(block.pairs() << 1 | np.repeat(block.training, block.lengths))
        starts = np.flatnonzero(np.diff(flagged >> 1, prepend=-1))
        training_counts = np.add.reduceat(flagged & 1, starts)[:, None]
        return encoding.pairs.offer(
            _block_id(row), block.keys(flagged[starts] >> 1), training_counts
        )

    requests = map_blocks_with_responses(
        blocks.drop("counts"), counts, build_request, REQUEST_SCHEMA
    )
    return sum_by_key(requests, lambda shard, keys, totals: (totals, []))


def _assign_dishes_to_blocks(
    blocks: DataFrame, counts: Mapping[str, DataFrame], encoding: _KeyEncoding
) -> DataFrame:
    """Build each block's sampler input: its constant counts and the dishes it must resample.

    For each word, `fixed` holds the table counts at one table per owned dish, and the word's seed
    if the block owns the word.
    """

    def select_owned_dishes(row: pa.Table, responses: _Responses) -> pa.Table:
        block = _Block(row, responses, encoding)
        dishes, is_owned = block.dishes(np.unique(block.pairs(), return_counts=True)[0])
        observed = Dishes(
            *(column[is_owned & (dishes.customers > 0)] for column in dishes)
        )
        initial_tables = _tables_by_word(
            observed, np.ones(len(observed.words)), len(block.ids)
        )
        fixed = np.column_stack(
            [initial_tables, block.seeds.view(np.int64) * block.owns_word]
        )
        return pa.table(
            {
                "block": row["block"],
                "id_steps": pack_varints(np.diff(block.ids, prepend=np.uint64(0))),
                "seeds": [block.seeds.astype(np.uint32).tobytes()],
                "fixed": pack_varints(fixed.ravel()),
                "shared": pack_varints(
                    np.concatenate(
                        [column[observed.customers > 1] for column in observed]
                    )
                ),
            }
        )

    schema = "block bigint, id_steps binary, seeds binary, fixed binary, shared binary"
    return map_blocks_with_responses(
        blocks.drop("counts"), counts, select_owned_dishes, schema
    )


def _run_gibbs_sampler(
    owned_dishes: DataFrame, encoding: _KeyEncoding, model: PitmanYor, vocab_size: int
) -> list[tuple[ParentRestaurant, DataFrame]]:
    """Return the last burn-in seating and the sampled seatings, starting from one table per dish."""
    dish_materializer = IterationMaterializer()
    burn_in_materializer = IterationMaterializer()
    owned_dishes = write_scratch_table(owned_dishes, dish_materializer)

    def build_initial_request(row: pa.Table) -> pa.Table:
        return encoding.words.offer(
            _block_id(row), _word_ids(row), unpack_varints(row["fixed"]).reshape(-1, 3)
        )

    initial_parent = ParentRestaurant(
        sweep=-1, customers=vocab_size, tables=vocab_size, dishes=vocab_size + 1
    )
    requests = _build_requests(
        owned_dishes.drop("seeds", "shared"), build_initial_request
    )
    sweeps = [_seat_parent(requests, model, initial_parent, burn_in_materializer)]
    for materializer in [burn_in_materializer] * model.burn_in + [None] * model.samples:
        parent, responses = sweeps[-1]
        requests = _seat_contexts(owned_dishes, responses, encoding, model, parent)
        sweeps.append(_seat_parent(requests, model, parent, materializer))
    dish_materializer.discard()
    return sweeps[model.burn_in :]


def _seat_contexts(
    owned_dishes: DataFrame,
    seating: DataFrame,
    encoding: _KeyEncoding,
    model: PitmanYor,
    parent: ParentRestaurant,
) -> DataFrame:
    def build_request(row: pa.Table, responses: _Responses) -> pa.Table:
        ids = _word_ids(row)
        repeated = Dishes(*unpack_varints(row["shared"]).reshape(3, -1))
        seeds = np.frombuffer(row["seeds"][0].as_py(), np.uint32).astype(np.uint64)
        previous = Seating(
            parent, seeds, *encoding.words.read(responses["before"], ids)[0]
        )
        counts = unpack_varints(row["fixed"]).reshape(-1, 3)
        counts[:, :2] += _tables_by_word(
            repeated, model.seat_contexts(repeated, previous) - 1, len(ids)
        )
        return encoding.words.offer(_block_id(row), ids, counts)

    return map_blocks_with_responses(
        owned_dishes, {"before": seating}, build_request, REQUEST_SCHEMA
    )


def _seat_parent(
    requests: DataFrame,
    model: PitmanYor,
    previous: ParentRestaurant,
    materializer: IterationMaterializer | None,
) -> tuple[ParentRestaurant, DataFrame]:
    def build_response(
        shard: int, ids: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, list[int]]:
        context_tables, customers, seeds = totals.T
        tables = model.seat_parent(seeds.astype(np.uint64), customers, previous)
        return np.column_stack([context_tables, customers, tables]), [
            customers.sum(),
            tables.sum(),
        ]

    responses = sum_by_key(requests, build_response, materializer)
    return (
        ParentRestaurant(
            previous.sweep + 1,
            *_aggregate_summaries(responses, F.sum, F.sum),
            previous.dishes,
        ),
        responses,
    )


def _score(
    blocks: DataFrame,
    counts: Mapping[str, DataFrame],
    sweeps: Sequence[tuple[ParentRestaurant, DataFrame]],
    encoding: _KeyEncoding,
    model: PitmanYor,
) -> DataFrame:
    """Score documents, averaging all sweeps but the first. Each is redrawn from the previous one."""
    parents = [parent for parent, _ in sweeps]

    def score_block(row: pa.Table, responses: _Responses) -> pa.Table:
        block = _Block(row, responses, encoding)
        distinct_bigrams, bigram_indices = np.unique(block.pairs(), return_inverse=True)
        dishes, _ = block.dishes(distinct_bigrams)
        seatings = (
            Seating(
                parent,
                block.seeds,
                *encoding.words.read(responses[str(parent.sweep)], block.ids)[0],
            )
            for parent in parents
        )
        total = sum(
            model.predict(dishes, block.word_counts, *pair)
            for pair in pairwise(seatings)
        )
        log_probability = np.log10(total / model.samples)
        log_counts = np.log10(block.word_counts + 1)
        return pa.table(
            {
                "doc_id": pc.list_flatten(row["doc_ids"]),
                "held_out": block.training == 0,
                "n_tokens": block.lengths,
                "n_known": segment_sums(
                    (block.word_counts > 0)[block.tokens], block.lengths
                ),
                "log_counts": segment_sums(log_counts[block.tokens], block.lengths),
                "score": segment_sums(log_probability[bigram_indices], block.lengths),
            }
        )

    schema = f"""
        doc_id {blocks.schema["doc_ids"].dataType.elementType.simpleString()}, held_out boolean,
        n_tokens bigint, n_known bigint, log_counts double, score double"""
    seatings = {str(parent.sweep): responses for parent, responses in sweeps}
    return map_blocks_with_responses(
        blocks.drop("counts"), {**counts, **seatings}, score_block, schema
    )


def _tables_by_word(dishes: Dishes, tables: np.ndarray, n_words: int) -> np.ndarray:
    """Sum the table counts for each word, both as a context and as a dish."""
    sums = [
        np.bincount(indices, tables, n_words)
        for indices in (dishes.contexts, dishes.words)
    ]
    return np.column_stack(sums).astype(np.int64)


def _build_requests(
    blocks: DataFrame, request_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from request_fn(pa.table(batch.slice(row_index, 1))).to_batches()

    return blocks.mapInArrow(process_partition, REQUEST_SCHEMA)


def _aggregate_summaries(
    responses: DataFrame, *agg_fns: Callable[[Column], Column]
) -> tuple[int, ...]:
    aggs = (
        F.zeroifnull(agg_fn(F.col("summary")[i])) for i, agg_fn in enumerate(agg_fns)
    )
    return tuple(responses.select(*aggs).first())


def _block_id(row: pa.Table) -> int:
    return row["block"][0].as_py()


def _word_hashes(row: pa.Table) -> np.ndarray:
    return np.frombuffer(row["hashes"][0].as_py(), np.uint64)


def _word_ids(row: pa.Table) -> np.ndarray:
    return np.cumsum(unpack_varints(row["id_steps"])).view(np.uint64)
