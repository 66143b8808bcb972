"""BPE encoding and decoding of a corpus, with long texts distributed across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.llm.blocks import iter_text_blocks
from moodline.llm.byte_bpe import ByteBpe
from moodline.llm.columns import apply_arrow_udf, content_hash, text_or_empty
from moodline.operators.joins import lookup
from moodline.workspace import materialize

LEAF_CHARS = 2**15

_IDS = "array<int>"
_ARROW_IDS = pa.list_(pa.int32())
# Amount of text to encode per output batch. Limits the token IDs held in worker memory.
_ENCODE_BATCH_SIZE = 2**20


def encode_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    leaf_chars: int = LEAF_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each (doc_id, text) row as (doc_id, ids).

    Texts longer than `leaf_chars` are recursively split at the midpoint into leaf chunks, which
    are repartitioned, encoded in parallel and merged with `ByteBpe.concatenate`. The result matches
    encoding the unsplit text, and each distinct long text is encoded only once. Shorter texts are
    encoded directly, without a shuffle.

    `round_trip` adds a `decoded` column with the text decoded from the token IDs. This uses less
    memory than calling `decode_ids` afterwards, which would run a second Python worker per task.

    No special tokens are added, but any that appear literally in a text are mapped to their IDs.
    Null and empty texts produce empty arrays. Document IDs are passed through, duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty DataFrame.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    is_long = F.length("text") > leaf_chars
    short_df = _encode(texts_df.filter(~is_long), tokenizer, round_trip)
    long_df = texts_df.filter(is_long).withColumn("key", content_hash(F.col("text")))
    encoded_df = _encode_long_texts(
        long_df.drop("doc_id").dropDuplicates(["key"]), tokenizer, leaf_chars
    )
    long_df = lookup(long_df, materialize(encoded_df), "key").select("doc_id", "ids")
    if round_trip:
        long_df = long_df.withColumn("decoded", decode_ids(F.col("ids"), tokenizer))
    return short_df.union(long_df)


def decode_ids(ids: Column, tokenizer: ByteBpe) -> Column:
    """Decode token ID arrays to text, including special tokens. Null arrays yield empty strings."""

    def decode_batch(sequences: pa.Array) -> pa.Array:
        texts = (tokenizer.decode(sequence.values) for sequence in sequences)
        return pa.array(texts, pa.string())

    return apply_arrow_udf(decode_batch, "string", F.coalesce(ids, F.array()))


def _encode(rows: DataFrame, tokenizer: ByteBpe, round_trip: bool = False) -> DataFrame:
    """Replace the `text` column with `ids`, and add `decoded` if `round_trip` is set."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _ENCODE_BATCH_SIZE):
            ids = [tokenizer.encode(text) for text in block["text"].to_pylist()]
            encoded = block.drop_columns("text").append_column(
                "ids", pa.array(ids, _ARROW_IDS)
            )
            if round_trip:
                decoded = pa.array(map(tokenizer.decode, ids), pa.string())
                encoded = encoded.append_column("decoded", decoded)
            yield encoded

    added_fields = StructType.fromDDL(
        f"ids {_IDS}, decoded string" if round_trip else f"ids {_IDS}"
    )
    return rows.mapInArrow(
        encode_batches, StructType([*rows.drop("text").schema, *added_fields])
    )


def _encode_long_texts(
    texts_df: DataFrame, tokenizer: ByteBpe, leaf_chars: int
) -> DataFrame:
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_split_into_leaves(text.as_py(), leaf_chars) for text in texts],
            pa.list_(pa.utf8()),
        )

    def merge_leaves(encoded_docs: pa.Array) -> pa.Array:
        leaf_token_ids = (
            [leaf.values.to_numpy() for leaf in doc.values] for doc in encoded_docs
        )
        return pa.array(list(map(tokenizer.concatenate, leaf_token_ids)), _ARROW_IDS)

    leaves = apply_arrow_udf(split_texts, "array<string>", F.col("text"))
    ids_in_leaf_order = F.sort_array(F.collect_list(F.struct("leaf_no", "ids")))["ids"]
    return (
        texts_df.select("key", leaves.alias("leaves"))
        .select("key", F.posexplode("leaves").alias("leaf_no", "text"))
        .repartition("key", "leaf_no")
        .transform(_encode, tokenizer)
        .groupBy("key")
        .agg(ids_in_leaf_order.alias("pieces"))
        .select(
            "key", apply_arrow_udf(merge_leaves, _IDS, F.col("pieces")).alias("ids")
        )
    )


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _split_into_leaves(text[:middle], leaf_chars) + _split_into_leaves(
        text[middle:], leaf_chars
    )
