"""Numbered commits of a stored table: what readers see switches in one step.

Data files are written first, under names that no reader looks for.  A commit is one small file
that names them; it is written aside and then renamed, so it exists whole or not at all.  Readers
take the highest number, and every earlier one stays readable."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class CommitConflict(RuntimeError):
    """Somebody else has committed since this writer last looked."""


class CommitLog:
    """The commits kept in `folder`, on any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self.folder = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._fs = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.folder, name)

    def numbers(self) -> list[int]:
        """All commits, the oldest first."""
        if not self._fs.exists(self.folder):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(self.folder)]
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def content(self, number: int) -> dict:
        """What commit `number` holds."""
        stream = self._fs.open(self._file(f"{number:012d}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def commit(self, number: int, content: dict) -> None:
        """Make `content` commit `number`, which must be free."""
        target, aside = self._file(f"{number:012d}.json"), self._file(f"{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(aside, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        if self._fs.exists(target) or not self._fs.rename(aside, target):
            self._fs.delete(aside, False)
            raise CommitConflict(f"commit {number} of {self.folder.toString()} exists; read the table again and repeat the load")
