"""Decode the message stream into a typed table so downstream jobs do not need to parse JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodline.operators.statuses import decode
from moodline.sources.tables import Tables, with_batch_size_limit
from moodline.streaming.job import BATCH_SECONDS, await_all, start_writer
from moodline.workspace import new_output_path


def start_decoding(
    messages: DataFrame,
    output_path: str,
    checkpoint: str,
    interval: float | None = BATCH_SECONDS,
) -> StreamingQuery:
    """Append statuses in all languages to the Parquet table at `output_path`, exactly once."""
    writer = decode(messages).writeStream.format("parquet").option("path", output_path)
    return start_writer(writer, checkpoint, interval)


def decode_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages into a typed status table and read it back."""
    messages = Tables(spark, data_dir).stream(
        "topic_messages", with_batch_size_limit(spark)
    )
    folder = new_output_path(spark, "statuses")
    await_all(
        [
            start_decoding(
                messages, f"{folder}/table", f"{folder}/checkpoint", interval=None
            )
        ]
    )
    return spark.read.schema(decode(messages).schema).parquet(f"{folder}/table")
