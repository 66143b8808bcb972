"""Sinks that publish micro-batches to Kafka or a plain Parquet directory for downstream use."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from moodline.files import SharedPath
from moodline.sources.tables import SCHEMAS
from moodline.sources.topics import is_kafka, kafka_write_options, to_kafka
from moodline.storage.manifest import Batch
from moodline.storage.segments import SegmentedTable
from moodline.workspace import require_shared_path


class KafkaSink:
    """Publishes to Kafka with at-least-once delivery."""

    def __init__(self, address: str, options: Mapping[str, str]):
        self._options = kafka_write_options(address) | dict(options)

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        to_kafka(messages).write.format("kafka").options(**self._options).save()


class ParquetSink:
    """Publishes exactly once, as plain Parquet files for any batch or streaming reader.

    Each batch is committed to a per-stream staging table under the hidden `_outbox`, then its files
    are moved to the output directory. A retry finds the commit and moves only the remaining files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        require_shared_path(spark, path)
        self._folder = SharedPath(spark, path)
        if (self._folder / "_spark_metadata").exists():
            raise FileExistsError(
                f"readers of {path} see only what its _spark_metadata lists"
            )
        self._folder.make_folder()
        self._outbox = cache(
            lambda name: SegmentedTable(spark, f"{path}/_outbox/{name}", schema)
        )

    def publish(self, df: DataFrame, batch: Batch) -> None:
        outbox = self._outbox(batch.stream)
        outbox.replace(df, batch=batch)
        (segment,) = outbox.segments()
        staging_dir = self._folder / f"_outbox/{batch.stream}/{segment.folder}"
        for name in staging_dir.names():
            if name.endswith(".parquet"):
                (staging_dir / name).move_to(self._folder / name)


def open_topic_sink(
    spark: SparkSession, address: str, options: Mapping[str, str]
) -> KafkaSink | ParquetSink:
    if is_kafka(address):
        return KafkaSink(address, options)
    return ParquetSink(spark, address, SCHEMAS["topic_messages"])
