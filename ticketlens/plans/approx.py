"""Bounded-error summaries for very large windows and clusters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1% target
standard error, so the state per group is a few kilobytes however many rows it
sees. Heavy-hitter shares need no sketch: the number of accounts or issue types
is tiny next to the row count, and a ``groupBy`` with map-side partial
aggregation yields exact shares for the price of one small shuffle, so the
reported estimate carries zero error and the 1%-3% band is cut at 2%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import detect
from ticketlens.operators.window import Window
from ticketlens.plans.detection import STANDARD, tickets, window_tickets

RELATIVE_SD = 0.01
SKETCH_BITS = 14
REPORT_SHARE = 0.02


def approx_window_overview(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Exact window ticket count and an HLL estimate of distinct accounts."""
    return window_tickets(spark, data_dir, window).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct("account", RELATIVE_SD).cast("double").alias("accounts_estimate"),
    )


def _heavy(df: DataFrame, key: str, min_share: float) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    shares = counts.select(key, (F.col("_n") / total).alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= min_share)


def approx_top_accounts(
    spark: SparkSession, data_dir: str, window: Window = STANDARD, min_share: float = REPORT_SHARE
) -> DataFrame:
    """Accounts holding at least ``min_share`` of the window, with their share."""
    return _heavy(window_tickets(spark, data_dir, window), "account", min_share)


def approx_top_issue_types(
    spark: SparkSession, data_dir: str, window: Window = STANDARD, min_share: float = REPORT_SHARE
) -> DataFrame:
    """Issue types holding at least ``min_share`` of the window, with their share."""
    return _heavy(window_tickets(spark, data_dir, window), "issue_type", min_share)


def approx_unique_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time patterns with an estimate of distinct resource lists, at most their size.

    One sketch serves every pattern: it lists small sets exactly and turns into
    registers as a set grows, with a standard error under 1%.
    """
    keyed = detect.keyed_members(tickets(spark, data_dir))
    named = F.concat(F.lit("="), "resources")  # the sketch passes over empty strings
    grouped = keyed.groupBy(*detect.PATTERN_KEY).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(named, SKETCH_BITS)).alias("_estimate"),
    )
    sizes = F.create_map(*[F.lit(x) for pair in detect.MIN_SIZE.items() for x in pair])
    return grouped.where(F.col("ticket_count") >= sizes[F.col("pattern_type")]).select(
        *detect.PATTERN_KEY,
        "ticket_count",
        F.least("_estimate", "ticket_count").cast("double").alias("contacts_estimate"),
    )
