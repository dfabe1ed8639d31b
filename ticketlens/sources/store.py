"""Append-only Parquet tables: the ticket store and the result cache log.

A table is an optional read-only base dataset plus append folders under a root.
Each append is one Spark write into a new folder; Spark's commit protocol
writes ``_SUCCESS`` last, and readers only take folders that carry it, so a job
that dies mid-write leaves nothing visible and a rerun starts clean.

Many small appends slow readers down, so :meth:`AppendTable.join_small` writes them anew as one
folder. Which appends that folder stands for is written first and counts once the folder committed.
The old folders are not read any more but stay on disk, and their labels remain known.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Sub-folders of ``root`` whose write committed, in name order."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hroot):
        if status.isDirectory():
            p = status.getPath()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                found.append(p.toString())
    return sorted(found)


def _name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def _size(spark: SparkSession, path: str) -> int:
    fs, hpath = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


#: Bytes below which an append counts as small.
SMALL = 64 * 2**20


class AppendTable:
    """A base dataset (optional, never written) plus committed appends under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, base: str | None = None):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.base = base

    def _read(self, path: str) -> DataFrame:
        df = self.spark.read.parquet(path)
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def appends(self) -> list[str]:
        """The folders of all committed appends."""
        return committed_folders(self.spark, os.path.join(self.root, "appends"))

    def parts(self) -> list[str]:
        """The folders that together hold all appended rows: joined ones in place of those they stand for."""
        joined = {_name(path): path for path in committed_folders(self.spark, os.path.join(self.root, "joined"))}
        if not joined:
            return self.appends()
        lists = self.spark.read.text([os.path.join(self.root, "lists", name) for name in joined])
        replaced = {row.value for row in lists.collect()}
        return [path for path in [*self.appends(), *joined.values()] if _name(path) not in replaced]

    def join_small(self, smaller_than: int = SMALL) -> str | None:
        """Write all parts under ``smaller_than`` bytes anew as one; returns its folder, None if there was nothing to join."""
        small = [path for path in self.parts() if _size(self.spark, path) < smaller_than]
        if len(small) < 2:
            return None
        name = f"joined-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame([(_name(path),) for path in small], "value string").coalesce(1).write.text(os.path.join(self.root, "lists", name))
        path = os.path.join(self.root, "joined", name)
        # AQE gives the files an even size
        self.spark.read.schema(self.schema).parquet(*small).hint("rebalance").write.parquet(path)
        return path

    def read(self) -> DataFrame:
        """The table as of now: base plus every committed append."""
        frames = [self._read(self.base)] if self.base else []
        if parts := self.parts():
            frames.append(self.spark.read.schema(self.schema).parquet(*parts))
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        return reduce(lambda a, b: a.unionByName(b), frames)

    def holding(self, rows: DataFrame) -> DataFrame:
        """Stored rows among which all that ``rows`` may repeat are found; here the whole table."""
        return self.read()

    def append(self, rows: DataFrame, label: str | None = None) -> str:
        """Write ``rows`` as one new committed append; returns its folder.

        Every attempt has a folder of its own, so one that broke off stands in no way."""
        name = f"{label or time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        path = os.path.join(self.root, "appends", name)
        rows.select([rows[f.name].cast(f.dataType) for f in self.schema.fields]).write.parquet(path)
        return path

    def part(self, label: str) -> str | None:
        """The committed append written under ``label``."""
        return next((p for p in self.appends() if _name(p).rpartition("-")[0] == label), None)

    def has_part(self, label: str) -> bool:
        return self.part(label) is not None
