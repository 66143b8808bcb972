"""Small-file I/O on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from __future__ import annotations

import os
from copy import copy
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved with the session's Hadoop configuration, like Spark's own paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._text = path.rstrip("/")
        self._java_path = self._java("org.apache.hadoop.fs.Path")
        self._path = self._java_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        child = copy(self)
        child._text = f"{self}/{name}"
        child._path = self._java_path(child._text)
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_local(self) -> bool:
        return self._fs.getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """The sorted names in this folder; none if it does not exist."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        if not len(paths):
            return []
        # Fetch all paths as a single "{a,b,c}" string to avoid several Py4J calls per path.
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent_dir = paths[0].toString().rpartition("/")[0]
        return sorted(f",{joined_paths[1:-1]}".split(f",{parent_dir}/")[1:])

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = self._java_path(f"{self}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            if self.is_local():
                # Use a hard link: a local rename would overwrite a concurrently created file.
                os.link(self._local_name(temp_path), self._local_name(self._path))
            elif self.exists() or not self._fs.rename(temp_path, self._path):
                raise (FileExistsError if self.exists() else OSError)(
                    f"cannot create {self}"
                )
        finally:
            self._fs.delete(temp_path, False)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def _local_name(self, path: JavaObject) -> str:
        return self._fs.makeQualified(path).toUri().getPath()

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, class_name)


class ScratchDirectory(SharedPath):
    """A uniquely named temporary directory, deleted on `discard` or at process exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
