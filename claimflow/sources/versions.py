"""Stored tables whose readers always see a complete version.

A version is a small file that lists data sets.  Each data set is written once, into
a folder of its own, and never changed.  So:

* a batch is added by writing only the batch, and leaves existing files untouched;
* what a stopped or failed run wrote is in no version, and doesn't count;
* a table is replaced by listing a new data set, so that readers of the former
  one can finish.

``_versions`` in the table's folder holds the versions, numbered.  The largest
number is the current one.  Folders may lie in any store that Spark reaches.  A
table has one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession


_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Partitions whose files a task writes at the same time. If it has more, the rest is sorted.
_PARTITIONS_AT_ONCE = 8
_READ_AT_ONCE = "spark.sql.files.maxPartitionBytes"
#: Bytes of input files that a task of a write reads. Parquet holds rows so tightly that sorting those of a larger piece takes gigabytes.
READ_BYTES = 16 << 20


@dataclass(frozen=True)
class DataSet:
    """A folder of Parquet files. ``kind`` tells apart tables that are published together, ``name`` the batches of one."""

    folder: str
    kind: str = "rows"
    name: str | None = None


def _bytes(size: str) -> int:
    """A size as Spark's settings write it, such as 128MB or 16m."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _version(self, number: int | str):
        return self._hadoop.Path(f"{self.path}/_versions/{number}")

    def _current(self) -> tuple[int, dict]:
        folder = self._hadoop.Path(f"{self.path}/_versions")
        names = [status.getPath().getName() for status in self._files.listStatus(folder)] if self._files.exists(folder) else []
        latest = max((int(name) for name in names if name.isdigit()), default=0)
        if not latest:
            return 0, {"data": [], "names": []}
        file = self._files.open(self._version(latest))
        try:
            return latest, json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def data(self, kind: str = "rows") -> list[DataSet]:
        """The current version's data sets, in the order in which they were added."""
        return [one for one in (DataSet(**entry) for entry in self._current()[1]["data"]) if one.kind == kind]

    def has(self, name: str) -> bool:
        """Whether a batch of this name was ever published, also if it has been merged with others since."""
        return name in self._current()[1]["names"]

    def unwritten(self, kind: str = "rows", name: str | None = None) -> DataSet:
        """A data set whose folder the caller writes before it is published."""
        return DataSet(f"{kind}-{uuid.uuid4().hex}", kind, name)

    def write(self, rows: DataFrame, kind: str = "rows", name: str | None = None, partition_by: Sequence[str] = ()) -> DataSet:
        """Store ``rows`` as a data set that no version lists yet."""
        data = self.unwritten(kind, name)
        before = {setting: self.spark.conf.get(setting) for setting in (_OPEN_FILES, _READ_AT_ONCE)}
        try:
            self.spark.conf.set(_READ_AT_ONCE, min(_bytes(before[_READ_AT_ONCE]), READ_BYTES))
            if partition_by:
                # A task keeps the files of some partitions open, so its rows needn't be sorted by partition on disk.
                self.spark.conf.set(_OPEN_FILES, max(int(before[_OPEN_FILES]), _PARTITIONS_AT_ONCE))
            rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{self.path}/{data.folder}")
        finally:
            for setting, value in before.items():
                self.spark.conf.set(setting, value)
        return data

    def publish(self, added: Sequence[DataSet], replace: bool = False) -> None:
        """Make ``added`` visible, all at once. With ``replace``, earlier data sets of their kinds are no longer listed."""
        number, current = self._current()
        kinds = {one.kind for one in added} if replace else set()
        content = {
            "data": [entry for entry in current["data"] if entry["kind"] not in kinds] + [asdict(one) for one in added],
            "names": current["names"] + [one.name for one in added if one.name],
        }
        unseen = self._version(f".{uuid.uuid4().hex}")
        file = self._files.create(unseen, False)
        try:
            file.write(bytearray(json.dumps(content).encode()))
        finally:
            file.close()
        if self._files.exists(self._version(number + 1)) or not self._files.rename(unseen, self._version(number + 1)):
            raise RuntimeError(f"{self.path} was changed by another writer at the same time")

    def add(self, rows: DataFrame, kind: str = "rows", name: str | None = None) -> None:
        """Store and publish a batch. One whose ``name`` was published before is left out, so it can be repeated after a stop."""
        if name is None or not self.has(name):
            self.publish([self.write(rows, kind, name)])

    def replace(self, rows: DataFrame, kind: str = "rows", partition_by: Sequence[str] = ()) -> None:
        self.publish([self.write(rows, kind, partition_by=partition_by)], replace=True)

    def folders(self, kind: str = "rows") -> list[str]:
        return [f"{self.path}/{one.folder}" for one in self.data(kind)]

    def read(self, kind: str = "rows") -> DataFrame:
        """All rows of the current version, which must have some data set of this kind."""
        folders = self.folders(kind)
        if not folders:
            raise ValueError(f"{self.path} holds no published {kind}")
        schema = self.spark.read.parquet(folders[0]).schema
        return self.spark.read.schema(schema).parquet(*folders)
