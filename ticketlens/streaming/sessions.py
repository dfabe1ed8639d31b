"""Ticket bursts told apart by the pauses between tickets, kept up to date from a stream.

A burst is a run of an account's tickets in which each was created at most ``gap_hours`` after
the one before it, across midnight too. Runs merge like their tickets do: two runs no further
apart than the gap are one. So each micro-batch is reduced to its runs and stored under its
epoch, and the bursts of any moment are the merged runs of all epochs. A ticket that arrives
months late forms a run that extends or joins earlier ones when it is merged, whatever the
order of arrival. A replayed epoch finds its runs stored and adds nothing.

Merging first joins the runs that start on one day, then those of an account. An account has
at most one separate run per gap of time, so that second step stays small for any number
of tickets.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketlens.sources.store import AppendTable
from ticketlens.sources.tables import TICKETS
from ticketlens.streaming.landing import landed_rows

RUNS = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("started", T.TimestampNTZType()),
        T.StructField("ended", T.TimestampNTZType()),
        T.StructField("ticket_count", T.LongType()),
    ]
)


def _merged(runs: DataFrame, gap: Column, *within: Column | str) -> DataFrame:
    """Runs no further apart than ``gap``, joined among those with equal ``within``."""
    in_order = Window.partitionBy(*within).orderBy("started")
    reached = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("started") > reached + gap, F.lit(True)).cast("int")
    numbered = runs.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(in_order))
    return numbered.groupBy(*within, "_run").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("ticket_count").alias("ticket_count"),
    ).select(*RUNS.fieldNames())


def merge_runs(runs: DataFrame, gap_hours: int = 2) -> DataFrame:
    """``runs(account, started, ended, ticket_count)`` joined wherever the pause is at most ``gap_hours``."""
    if not 0 < gap_hours <= 24:
        raise ValueError("the gap must be between 1 and 24 hours")
    gap = F.make_dt_interval(hours=F.lit(gap_hours))
    at_once = runs.groupBy("account", "started").agg(F.max("ended").alias("ended"), F.sum("ticket_count").alias("ticket_count"))
    same_day = _merged(at_once.withColumn("_day", F.to_date("started")), gap, "account", "_day")
    return _merged(same_day, gap, "account")


def runs_of(tickets: DataFrame, gap_hours: int = 2) -> DataFrame:
    """The runs of ``tickets(account, created)``; undated ones belong to none."""
    single = tickets.where("created is not null").select(
        "account", F.col("created").alias("started"), F.col("created").alias("ended"), F.lit(1).cast("long").alias("ticket_count")
    )
    return merge_runs(single, gap_hours)


def bursts_of(runs: DataFrame, least: int = 3) -> DataFrame:
    """Runs of at least ``least`` tickets, with the number of dates they span.

    With pauses of a day at most, no date between the first and the last is without a ticket."""
    days = (F.date_diff(F.to_date("ended"), F.to_date("started")) + 1).cast("long")
    return runs.where(F.col("ticket_count") >= least).select("account", "started", "ended", "ticket_count", days.alias("days"))


def _table(spark: SparkSession, work_dir: str) -> AppendTable:
    return AppendTable(spark, os.path.join(work_dir, "runs"), RUNS)


def start_burst_sessions(
    spark: SparkSession, source_dir: str, work_dir: str, gap_hours: int = 2, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start collecting runs from ticket-store Parquet files landing in ``source_dir``."""
    table = _table(spark, work_dir)
    stream = landed_rows(spark, TICKETS, source_dir, files_per_trigger)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        label = f"epoch-{epoch_id:012d}"
        if not table.has_part(label):
            table.append(runs_of(batch, gap_hours), label=label)

    checkpoint = os.path.join(work_dir, "checkpoint")
    return stream.select("account", "created").writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).start()


def current_bursts(spark: SparkSession, work_dir: str, gap_hours: int = 2, least: int = 3) -> DataFrame:
    """All bursts of the tickets that have arrived so far."""
    return bursts_of(merge_runs(_table(spark, work_dir).read(), gap_hours), least)
