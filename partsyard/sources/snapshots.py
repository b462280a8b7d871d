"""Output folders that change in one step: a small file names the parts that count.

Plain Parquet folders have no transactions.  A job that adds to a table, or
replaces parts of it, writes new folders first and then commits a *snapshot*:
a numbered JSON file that lists the folders in use and whatever else has to
change together with them.  A crash before that leaves the last snapshot as it
was, and of two writers with the same number only one succeeds.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_LOG = "_snapshots"


class Snapshots:
    """The snapshots of one output folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop, self._conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
        self._log = self._hadoop.Path(f"{self.root}/{_LOG}")
        self._files = self._log.getFileSystem(self._conf)
        self._written: set[str] = set()

    def latest(self, before: int | None = None) -> tuple[int, dict[str, Any]]:
        """Number and content of the newest snapshot (older than ``before``); (-1, {}) if there is none."""
        if not self._files.exists(self._log):
            return -1, {}
        names = [s.getPath().getName() for s in self._files.listStatus(self._log)]
        numbers = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
        number = max((n for n in numbers if before is None or n < before), default=-1)
        return number, json.loads(self._read(number)) if number >= 0 else {}

    def new_folder(self, kind: str) -> str:
        """A name for a folder to write below the root; it counts once a snapshot lists it in ``folders``."""
        name = f"{kind}-{uuid.uuid4().hex}"
        self._written.add(name)
        return name

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def inside(self, name: str) -> list[str]:
        """Names of the files and folders in one of the root's folders."""
        return [s.getPath().getName() for s in self._files.listStatus(self._hadoop.Path(self.path(name)))]

    def commit(self, number: int, content: dict[str, Any]) -> bool:
        """Makes ``content`` the snapshot ``number``; False if another writer has taken that number.

        Folders that this object wrote are removed once neither this snapshot
        nor the one before lists them, so a result read before this commit
        still works until the next one.
        """
        _, previous = self.latest(before=number)
        staged = self._hadoop.Path(self._log, f".{uuid.uuid4().hex}")
        out = self._files.create(staged, False)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        how = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        target = self._files.makeQualified(self._name(number))
        context = self._hadoop.FileContext.getFileContext(target.toUri(), self._conf)
        try:
            context.rename(self._files.makeQualified(staged), target, how)
        except Py4JJavaError as error:
            if not error.java_exception.getClass().getSimpleName().endswith("FileAlreadyExistsException"):
                raise
            self._files.delete(staged, False)
            return False
        for name in self._written - set(content.get("folders", ())) - set(previous.get("folders", ())):
            self._files.delete(self._hadoop.Path(self.path(name)), True)
            self._written.discard(name)
        return True

    def _name(self, number: int):
        return self._hadoop.Path(self._log, f"{number:012d}.json")

    def _read(self, number: int) -> str:
        stream = self._files.open(self._name(number))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
