"""Scratch space on shared storage, so that no job depends on a single executor's local disk."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from moodline.files import ScratchDirectory, SharedPath

_log = logging.getLogger(__name__)
_scope: ContextVar[list[ScratchDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodline-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/moodline"


def require_shared_path(spark: SparkSession, path: str) -> None:
    """Reject a relative local path on a cluster, where it resolves differently on each node."""
    is_relative = (
        not path.startswith(("/", "file:")) and SharedPath(spark, path).is_local()
    )
    if is_relative and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{path} must be a folder that every executor can reach")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root for a job with no explicit output path."""
    output_path = f"{shared_root(spark)}/{prefix}-{uuid4().hex}"
    _log.info("writing %s to %s", prefix, output_path)
    return output_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return that table.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint,
    Parquet allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, _new_scratch_folder(rows.sparkSession))


class IterationMaterializer:
    """Materializes each iteration of a loop, retaining only the latest result."""

    def __init__(self) -> None:
        self._folder: ScratchDirectory | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration. The previous result can no longer be read afterwards."""
        previous_dir, self._folder = self._folder, _new_scratch_folder(
            rows.sparkSession
        )
        materialized_df = _write_and_read_back(rows, self._folder)
        if previous_dir is not None:
            previous_dir.discard()
        return materialized_df

    def discard(self) -> None:
        """Discard the latest iteration's scratch directory."""
        if self._folder is not None:
            self._folder.discard()


def _new_scratch_folder(spark: SparkSession) -> ScratchDirectory:
    scratch_dir = ScratchDirectory(spark, shared_root(spark))
    scope = _scope.get()
    if scope is not None:
        scope.append(scratch_dir)
    return scratch_dir


def _write_and_read_back(rows: DataFrame, scratch_dir: ScratchDirectory) -> DataFrame:
    rows.write.mode("append").parquet(str(scratch_dir))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(scratch_dir))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, discard the tables that `materialize` wrote inside the block."""
    scratch_dirs: list[ScratchDirectory] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
