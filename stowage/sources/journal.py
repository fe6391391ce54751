"""Small named metadata records, such as checkpoints and load events, stored alongside the data."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from functools import cached_property
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Journal:
    """A directory with one JSON file per entry, on any file system that Spark can write to.

    Entries are immutable and written atomically. Writing an entry does not trigger a Spark job.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._file(name))

    def get(self, name: str) -> dict[str, Any] | None:
        """Return the entry with this name, or None if it does not exist."""
        if name not in self:
            return None
        stream = self._files.open(self._file(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def record(self, name: str, entry: Mapping[str, Any]) -> None:
        """Write a new entry. Raises `FileExistsError` if the name already exists."""
        temp_path = self._hadoop_path(f"{self.path}/_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry, default=str).encode())
        finally:
            stream.close()
        if name in self or not self._files.rename(temp_path, self._file(name)):
            raise FileExistsError(f"{self.path} already has an entry {name!r}.")

    def last_number(self, last_known: int = 0) -> int:
        """Find the last of the entries named 1, 2, 3, ... by exponential search from `last_known`."""
        step = 1
        while str(last_known + step) in self:
            last_known, step = last_known + step, 2 * step
        candidates = range(last_known + 1, last_known + step)
        return last_known + bisect_left(
            candidates, True, key=lambda number: str(number) not in self
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all entries into a DataFrame."""
        if not self._files.exists(self._hadoop_path(self.path)):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).json(self.path, mode="FAILFAST")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self) -> Any:
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _file(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/entry-{quote(name, safe='')}.json")
