"""File utilities for any file system Spark writes to: HDFS, object storage or local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._new_path(self.location).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, for readers unaware of Spark's default file system."""
        return self._fs.makeQualified(self._resolve(name)).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, excluding marker and temporary files."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches the glob `pattern`, or None."""
        matches = self._fs.globStatus(self._resolve(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(self, name: str, text: str) -> None:
        """Atomically create a file containing `text`, or raise if it already exists."""
        target = self._resolve(name)
        temp_path = self._new_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path(name))

    def _resolve(self, name: str):
        return self._new_path(self.path(name))


class TemporaryFolder(Folder):
    """A unique subfolder of `parent`, deleted by `remove` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._new_path(self.location)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
