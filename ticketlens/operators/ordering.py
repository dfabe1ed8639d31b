"""Ranking a whole DataFrame without funnelling it through one task.

``row_number()`` over an un-partitioned window moves every row into a single
partition. ``rank_rows`` instead range-sorts the rows across partitions,
materialises that order with ``checkpoint()`` (so both passes see the same
partitioning), counts rows per partition (one small row each), and adds each
partition's offset to the row's position inside its partition. The offsets
table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order`` (which must be a total order)."""
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )
