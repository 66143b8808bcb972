"""Shared streaming job infrastructure: triggers, checkpoints and micro-batch IDs."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodline.files import SharedPath
from moodline.sources.tables import Tables, with_batch_size_limit
from moodline.storage.manifest import Batch
from moodline.storage.segments import SegmentedTable
from moodline.workspace import new_output_path, require_shared_path, scratch_scope

# The analyzer's trigger interval. Per-batch tables also use it to bucket arrival times.
BATCH_SECONDS = 2

_STREAM_ID_FILE = "stream_id"

_log = logging.getLogger(__name__)


def start_writer(
    writer: DataStreamWriter, checkpoint: str, interval: float | None
) -> StreamingQuery:
    """Trigger a batch every `interval` seconds. If None, process the available data and stop."""
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(interval * 1_000)} milliseconds")
    return writer.option("checkpointLocation", checkpoint).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def skip_backlog(stream: DataFrame, checkpoint: str) -> None:
    """On a job's first start, checkpoint existing files as processed without reading them."""
    spark = stream.sparkSession
    if not (SharedPath(spark, checkpoint) / _STREAM_ID_FILE).exists():
        noop_writer = stream.writeStream.foreachBatch(lambda batch_df, batch_id: None)
        start_writer(noop_writer, checkpoint, None).awaitTermination()
        _get_or_create_stream_id(spark, checkpoint)


def _get_or_create_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Return an ID that is stable for the checkpoint's lifetime. Batch IDs are unique within it."""
    id_file = SharedPath(spark, checkpoint) / _STREAM_ID_FILE
    if not id_file.exists():
        id_file.create_text(uuid4().hex)
    return id_file.read_text()


class StreamJob(ABC):
    """Base class for streaming jobs with a `foreachBatch` sink.

    After a failure, Spark calls `process` with the same batch, and tables skip batches they have
    already committed. A job is therefore exactly-once if it writes each table before the tables
    it was derived from.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, checkpoint: str):
        require_shared_path(spark, checkpoint)
        self.spark = spark
        self.checkpoint = checkpoint

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations in the streaming plan, where they can prune source columns."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch of prepared rows."""

    def start(
        self, stream: DataFrame, interval: float | None = BATCH_SECONDS
    ) -> StreamingQuery:
        """Start or resume the job; see `start_writer` for `interval`."""
        stream_id = _get_or_create_stream_id(self.spark, self.checkpoint)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            with scratch_scope():
                self.process(batch_df, Batch(stream_id, batch_id))
            elapsed_seconds = time.monotonic() - start_time
            _log.info(
                "%s wrote batch %d in %.1f s",
                type(self).__name__,
                batch_id,
                elapsed_seconds,
            )

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return start_writer(writer, self.checkpoint, interval)


class LiveTable(StreamJob):
    """A job that incrementally maintains a result, with its checkpoint and tables in one folder."""

    # The input table that the job streams.
    source = "topic_messages"
    # Whether batches must arrive in time order. If so, the job fails rather than produce a wrong
    # result, and reads a backlog as one batch, since files and topic partitions are not split by
    # time.
    needs_order = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/checkpoint")

    @classmethod
    def open(cls, tables: Tables, folder: str) -> Self:
        """Create or reopen the job in `folder`, loading its dependencies from `tables`.

        Subclasses that need more than the word lists override this.
        """
        return cls(tables.spark, folder, tables.word_lists)

    @classmethod
    def replay(cls, tables: Tables) -> DataFrame:
        """Run a new job over the entire source and return the result."""
        job = cls.open(tables, new_output_path(tables.spark, cls.__name__))
        return job.catch_up(tables.stream(cls.source, job.reader_options()))

    def reader_options(
        self, options: Mapping[str, str] | None = None
    ) -> Mapping[str, str] | None:
        """Return the source reader options, with a batch size limit unless `needs_order` is set."""
        return (
            options if self.needs_order else with_batch_size_limit(self.spark, options)
        )

    def compact(self) -> None:
        """Compact the large files in the job's tables, which the running job does not merge."""
        for table in vars(self).values():
            if isinstance(table, SegmentedTable):
                table.compact_large()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result. Safe to call while the job is running."""

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        await_all([self.start(stream, interval=None)])
        return self.read()
