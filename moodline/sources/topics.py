"""Message topics backed by a Kafka cluster (`kafka://host:port,...`) or a Parquet directory.

Both provide the columns topic, partition_no, msg_offset, arrived_at, msg_key and msg_value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.sources.tables import SCHEMAS, stream_parquet

KAFKA_SCHEME = "kafka://"
EARLIEST = "earliest"
LATEST = "latest"

# The unique key of a message, and the sort key that defines arrival order.
POSITION_COLUMNS = ("topic", "partition_no", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *POSITION_COLUMNS)


def is_kafka(address: str) -> bool:
    return address.startswith(KAFKA_SCHEME)


def parse_topic_names(topics_csv: str) -> list[str]:
    """Split on commas and deduplicate the names, without trimming whitespace."""
    return list(dict.fromkeys(topics_csv.split(",")))


def read_topics(
    spark: SparkSession,
    address: str,
    topics: Sequence[str] | None = None,
    start_position: str = EARLIEST,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the given topics, or to all topics if `topics` is None.

    Kafka applies `start_position` itself. For a directory, `streaming.job.skip_backlog` applies it.
    """
    if is_kafka(address):
        kafka_options = kafka_read_options(address, topics, start_position) | dict(
            options or {}
        )
        return from_kafka(
            spark.readStream.format("kafka").options(**kafka_options).load()
        )
    messages = stream_parquet(spark, address, SCHEMAS["topic_messages"], options)
    return messages if topics is None else messages.filter(F.col("topic").isin(*topics))


def kafka_read_options(
    address: str, topics: Sequence[str] | None, start_position: str
) -> dict[str, str]:
    subscription = (
        {"subscribePattern": ".*"}
        if topics is None
        else {"subscribe": ",".join(topics)}
    )
    return {
        **_broker_options(address),
        **subscription,
        "startingOffsets": start_position,
    }


def kafka_write_options(address: str) -> dict[str, str]:
    return {**_broker_options(address), "kafka.acks": "1"}


def _broker_options(address: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": address.removeprefix(KAFKA_SCHEME)}


def from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    return messages.select("topic", "msg_key", "msg_value").toDF(
        "topic", "key", "value"
    )
