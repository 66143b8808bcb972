"""Aggregate counts across the corpus from the numpy arrays held by each block of documents.

One row per bigram would take several times the size of the corpus text, and per-row overhead would
dominate the runtime. Instead, a block sends its keys and counts as one packed request row per
shard of the key space. Spark groups the requests by shard, and each shard responds to every block
with the totals for the keys it sent. Counts are pre-aggregated, so a block sends each key only
once, which avoids hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.blocks import (
    from_byte_buffers,
    to_byte_buffers,
    invert_permutation,
    lengths_to_offsets,
    segment_sums,
)
from moodline.workspace import IterationMaterializer

# The working arrays for this many keys take about 100 MB.
KEYS_PER_SHARD = 1_000_000
# Integers are packed and unpacked in batches whose working arrays fit in the CPU cache.
_ENCODE_BATCH_VALUES = 2**14
_DECODE_BATCH_BYTES = 2**15

REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "block bigint, shard bigint, answers binary, summary array<bigint>"
# Shuffle files are redundant once a table is written, and small counts need entropy coding.
_SCRATCH_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Maps (shard ID, keys, totals) to (one response row per key, shard summary statistics).
ResponseFn = Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, list[int]]]


@dataclass(frozen=True)
class KeySpace:
    """A space of 64-bit keys, hash-partitioned into a fixed number of shards."""

    shards: int

    def offer(self, block_id: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build `REQUEST_SCHEMA` rows from a block's distinct keys and one row of counts per key."""
        order, key_shards = self._route(keys)
        keys, key_shards = keys[order], key_shards[order]
        starts = np.flatnonzero(np.insert(key_shards[1:] != key_shards[:-1], 0, True))
        shards = key_shards[starts]
        sizes = np.diff(starts, append=len(keys))
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        return pa.table(
            {
                "block": np.full(len(shards), block_id),
                "shard": shards.astype(np.int64),
                "keys": pack_varints(deltas, sizes),
                "counts": pack_varints(
                    counts.take(order, axis=0).ravel(), sizes * counts.shape[1]
                ),
            }
        )

    def read(
        self, responses: pa.Table, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the decoded response columns for a block's keys, and a mask of the keys it owns.

        Each key is owned by exactly one of the blocks that sent it.
        """
        rows = unpack_varints(responses.sort_by("shard")["answers"]).reshape(
            len(keys), -1
        )
        ordered_rows = rows.take(invert_permutation(self._route(keys)[0]), axis=0)
        is_owned = ordered_rows[:, 0] & 1 > 0
        ordered_rows[:, 0] >>= 1
        return ordered_rows.T, is_owned

    def _route(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the keys by shard and value, and the shard of each key."""
        hashes = (keys ^ (keys >> 23)) * np.uint64(0x9E3779B97F4A7C15) >> 32
        shards = (hashes * np.uint64(self.shards) >> 32).astype(
            np.min_scalar_type(self.shards)
        )
        if np.all(keys[:-1] < keys[1:]):
            return np.argsort(shards, kind="stable"), shards
        key_order = np.argsort(keys)
        return key_order[np.argsort(shards[key_order], kind="stable")], shards


def sum_by_key(
    requests: DataFrame,
    response_fn: ResponseFn,
    materializer: IterationMaterializer | None = None,
) -> DataFrame:
    """Sum the request counts by key, apply `response_fn` to the totals and materialize the result.

    One row per shard holds the `summary` that `response_fn` returned for that shard.
    """

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        data, offsets = to_byte_buffers(shard_requests["keys"].combine_chunks())
        sizes = segment_sums(data < 0x80, np.diff(offsets))
        prefix_sums = np.insert(
            np.cumsum(unpack_varints(shard_requests["keys"]).view(np.uint64)), 0, 0
        )
        request_keys = prefix_sums[1:] - np.repeat(
            prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
        )
        keys, owner_indices, key_indices = np.unique(
            request_keys, return_index=True, return_inverse=True
        )
        counts = unpack_varints(shard_requests["counts"]).reshape(len(request_keys), -1)
        totals = np.column_stack(
            [np.bincount(key_indices, column) for column in counts.T]
        )
        responses, summary = response_fn(
            shard_requests["shard"][0].as_py(), keys, totals.astype(np.int64)
        )
        # The lowest bit of the first response column flags the block that owns the key.
        rows = responses.take(key_indices, axis=0)
        rows[:, 0] <<= 1
        rows[owner_indices, 0] |= 1
        summaries = pa.array(
            [summary] + [None] * (len(sizes) - 1), pa.list_(pa.int64())
        )
        return (
            shard_requests.select(["block", "shard"])
            .append_column("answers", pack_varints(rows.ravel(), sizes * rows.shape[1]))
            .append_column("summary", summaries)
        )

    return write_scratch_table(
        requests.groupBy("shard").applyInArrow(aggregate_shard, _RESPONSE_SCHEMA),
        materializer,
    )


def map_blocks_with_responses(
    blocks: DataFrame,
    responses: Mapping[str, DataFrame],
    block_fn: Callable[[pa.Table, Mapping[str, pa.Table]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `block_fn` to each block's row and its matching rows from every response table."""
    names = list(responses)

    def process_block(block: pa.Table, response_rows: pa.Table) -> pa.Table:
        return block_fn(
            block,
            {
                name: response_rows.filter(pc.equal(response_rows["name"], name))
                for name in names
            },
        )

    tagged_responses = (
        df.drop("summary").withColumn("name", F.lit(name))
        for name, df in responses.items()
    )
    responses_by_block = reduce(
        lambda acc, df: acc.union(df), tagged_responses
    ).groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(process_block, schema)
    )


def write_scratch_table(
    df: DataFrame, materializer: IterationMaterializer | None = None
) -> DataFrame:
    """Write a scratch table with low disk usage, replacing the previous one of `materializer`."""
    with _settings(df.sparkSession, _SCRATCH_WRITE_CONF):
        return (materializer or IterationMaterializer()).materialize(df)


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in values.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def pack_varints(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """Encode unsigned integers as LEB128 varints, in segments of `sizes` values or as one segment."""
    values = values.astype(np.uint64, copy=False)
    starts = range(0, len(values) + 1, _ENCODE_BATCH_VALUES)
    batches = (
        _encode(values[start : start + _ENCODE_BATCH_VALUES]) for start in starts
    )
    data, widths = map(np.concatenate, zip(*batches))
    offsets = lengths_to_offsets(
        [len(data)] if sizes is None else segment_sums(widths, sizes)
    )
    return from_byte_buffers(data, offsets).cast(pa.binary())


def unpack_varints(segments: pa.ChunkedArray) -> np.ndarray:
    """Decode all segments into one flat array. Values that use all 64 bits come back as signed."""
    data, _ = to_byte_buffers(segments.combine_chunks())
    values = np.empty(np.count_nonzero(data < 0x80), np.int64)
    n_decoded = 0
    while len(data):
        last_bytes = np.flatnonzero(data[:_DECODE_BATCH_BYTES] < 0x80)
        n_bytes = last_bytes[-1] + 1
        _decode(
            data[:n_bytes], last_bytes, values[n_decoded : n_decoded + len(last_bytes)]
        )
        data = data[n_bytes:]
        n_decoded = n_decoded + len(last_bytes)
    return values


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the varint-encoded bytes and the byte width of each value."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = _mask_to_indexer(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return data, widths


def _decode(data: np.ndarray, last_bytes: np.ndarray, values: np.ndarray) -> None:
    """Decode into `values`, highest seven bits first. `data` must end on a varint boundary."""
    values[:] = data.take(last_bytes)
    previous_bytes = np.concatenate([data[-1:], data[:-1]])
    pending = np.flatnonzero(previous_bytes.take(last_bytes) >= 0x80)
    positions = last_bytes[pending]
    partial = values[pending]
    lower_bytes = previous_bytes.take(positions)
    while len(pending):
        values[pending] = partial = partial << 7 | lower_bytes & 0x7F
        positions -= 1
        lower_bytes = previous_bytes.take(positions)
        remaining = _mask_to_indexer(lower_bytes >= 0x80)
        pending = pending[remaining]
        positions = positions[remaining]
        partial = partial[remaining]
        lower_bytes = lower_bytes[remaining]


def _mask_to_indexer(mask: np.ndarray) -> np.ndarray | slice:
    return slice(None) if mask.all() else np.flatnonzero(mask)
