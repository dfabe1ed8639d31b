"""Ticket counts per account, issue type and day, kept up to date from newly added tickets.

Trends over the whole history need no tickets, only how many there were each day. The counts
are an append table: each append of the ticket store is counted once and named after it, so
catching up reads only appends that are not counted yet, and may be repeated after a stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.sources.store import AppendTable

DAILY_COUNTS = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("issue_type", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("tickets", T.LongType()),
    ]
)
BASE = "base"


class DailyCounts:
    """The daily counts of one ticket store; undated tickets have a null ``day``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = AppendTable(spark, root, DAILY_COUNTS)

    def read(self) -> DataFrame:
        return self.table.read()

    def catch_up(self, store: AppendTable) -> list[str]:
        """Count every part of ``store`` that is not counted yet; returns the paths that were read."""
        parts = {os.path.basename(path.rstrip("/")): path for path in store.appends()}
        if store.base:
            parts = {BASE: store.base} | parts
        counted = {os.path.basename(path.rstrip("/")).rpartition("-")[0] for path in self.table.appends()}
        new = {name: path for name, path in parts.items() if name not in counted}
        for name, path in new.items():
            tickets = self.spark.read.parquet(path).select("account", "issue_type", F.to_date("created").alias("day"))
            self.table.append(tickets.groupBy("account", "issue_type", "day").agg(F.count(F.lit(1)).alias("tickets")), name)
        return list(new.values())
