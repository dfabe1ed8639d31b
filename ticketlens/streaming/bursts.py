"""Same-day burst alerts raised while tickets stream into the store.

Every micro-batch is reduced to its accounts and calendar days of ``created``: how many
tickets arrived and when the first ones did. Added to what earlier batches left, that gives
each day's count and, from its third ticket on, the time of its alert. Both are stored under the
batch's epoch, also for days below three tickets, and kept for good, so tickets that arrive months
after they were created still count. Tickets arrive in order of ``imported_at`` within a batch;
across batches the stream itself delivers in arrival order. A replayed epoch finds its rows stored
and cannot raise an alert twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketlens.sources.store import AppendTable
from ticketlens.sources.tables import TICKETS
from ticketlens.streaming.landing import landed_rows

BURST_SIZE = 3

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("burst_date", T.DateType()),
        T.StructField("ticket_count", T.LongType()),
        T.StructField("alerted_at", T.TimestampType()),
    ]
)
DAY = ["account", "burst_date"]
#: When the first tickets of a day arrived, as many as make a burst.
ARRIVALS = [f"arrival_{place}" for place in range(1, BURST_SIZE + 1)]


def arrivals(tickets: DataFrame) -> DataFrame:
    """Per account and day, how many ``tickets`` were ``added`` and when the first of them arrived.

    Tickets that arrived at one time are counted first, so a busy day is a few rows when it is put in order."""
    dated = tickets.where(F.col("created").isNotNull()).select("account", F.to_date("created").alias("burst_date"), "imported_at")
    at_once = dated.groupBy(*DAY, "imported_at").agg(F.count(F.lit(1)).alias("tickets"))
    in_order = Window.partitionBy(*DAY).orderBy(F.col("imported_at").asc_nulls_last())
    so_far = F.sum("tickets").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_once.withColumn("_so_far", so_far).groupBy(*DAY).agg(
        F.sum("tickets").alias("added"),
        *[F.min(F.when(F.col("_so_far") >= place, F.col("imported_at"))).alias(name) for place, name in enumerate(ARRIVALS, 1)],
    )


def burst_updates(known: DataFrame, tickets: DataFrame) -> DataFrame:
    """The new count and alert of every account and day that ``tickets`` add to; ``known`` holds all earlier ones."""
    days = known.unionByName(arrivals(tickets), allowMissingColumns=True).groupBy(*DAY).agg(
        F.coalesce(F.max("ticket_count"), F.lit(0)).alias("_before"),
        *[F.max(name).alias(name) for name in ["alerted_at", "added", *ARRIVALS]],
    )
    alerted_at = F.when(F.col("_before") >= BURST_SIZE, F.col("alerted_at"))
    for place, name in enumerate(ARRIVALS, 1):
        alerted_at = alerted_at.when(F.col("_before") == BURST_SIZE - place, F.col(name))
    return days.where(F.col("added").isNotNull()).select(
        *DAY, (F.col("_before") + F.col("added")).alias("ticket_count"), alerted_at.alias("alerted_at")
    )


def updates_table(spark: SparkSession, root: str) -> AppendTable:
    """The state of every account and day after each epoch that added to it."""
    return AppendTable(spark, root, ALERT_SCHEMA)


def start_burst_alerts(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start raising burst alerts from ticket-store Parquet files landing in ``source_dir``."""
    updates = updates_table(spark, os.path.join(work_dir, "alerts"))
    stream = landed_rows(spark, TICKETS, source_dir, files_per_trigger)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        label = f"epoch-{epoch_id:012d}"
        if not updates.has_part(label):
            updates.append(burst_updates(updates.read(), batch), label=label)

    return (
        stream.select("account", "created", "imported_at")
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .start()
    )


def current_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest state of every alerted (account, day)."""
    alerted = updates_table(spark, os.path.join(work_dir, "alerts")).read().where(F.col("ticket_count") >= BURST_SIZE)
    # a day's count only grows, and its alert keeps its time
    return alerted.groupBy(*DAY).agg(F.max("ticket_count").alias("ticket_count"), F.max("alerted_at").alias("alerted_at"))
