"""Monthly answers from small daily summaries that are stored instead of the tickets.

A day's summary holds its exact number of tickets and sketches of bounded size: frequent
accounts, and the sets of its accounts and technicians. Sketches merge, so any period is
answered by merging its days, and a new day adds one row.

Frequent items: with ``TRACKED`` accounts per sketch, counts are off by less than 0.2 % of the
tickets merged. Sets: 2**``SET_BITS`` hashes at most, a standard error of 0.4 %; for an
intersection it grows to 1.3 % where a tenth of both sets is shared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.text import primary_contact
from ticketlens.plans.detection import tickets
from ticketlens.session import run_folder

TRACKED = 2048
SET_BITS = 16
#: Share from which an account is reported: between those that must and those that must not appear.
REPORT_SHARE = 0.02


def _written(summary: DataFrame, label: str) -> DataFrame:
    path = os.path.join(run_folder(summary.sparkSession, label), "daily_summaries")
    summary.write.parquet(path)
    return summary.sparkSession.read.parquet(path)


def _by_day(spark: SparkSession, data_dir: str, *sketches: Column) -> DataFrame:
    dated = tickets(spark, data_dir).where("created is not null")
    return dated.groupBy(F.to_date("created").alias("day")).agg(F.count(F.lit(1)).alias("tickets"), *sketches)


def _month(day: str = "day") -> Column:
    return F.trunc(day, "month").alias("month")


def monthly_top_accounts(spark: SparkSession, data_dir: str, least_share: float = REPORT_SHARE) -> DataFrame:
    """The heaviest accounts of every month with their estimated share of its tickets."""
    frequent = F.expr(f"approx_top_k_accumulate(account, {TRACKED})").alias("accounts")
    days = _written(_by_day(spark, data_dir, frequent), "frequent-accounts")
    months = days.groupBy(_month()).agg(
        F.sum("tickets").alias("month_tickets"), F.expr(f"approx_top_k_combine(accounts, {TRACKED})").alias("accounts")
    )
    most = F.expr(f"approx_top_k_estimate(accounts, {int(2 / least_share)})")
    heavy = months.select("month", "month_tickets", F.explode(most).alias("top"))
    share = F.least(F.col("top.count") / F.col("month_tickets"), F.lit(1.0))
    return heavy.select("month", F.col("top.item").alias("account"), "month_tickets", share.alias("share_estimate")).where(
        F.col("share_estimate") >= least_share
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, accounts and technicians of every month, and the accounts that were there the month before too."""

    def members(name: Column) -> Column:
        return F.theta_sketch_agg(name, SET_BITS)

    named = F.concat(F.lit("="), "account")  # sketches pass over empty strings
    contact = primary_contact("resources")
    days = _written(
        _by_day(spark, data_dir, members(named).alias("accounts"), members(F.when(contact != "", contact)).alias("technicians")), "active-sets"
    )
    months = days.groupBy(_month()).agg(
        F.sum("tickets").alias("tickets"), *[F.theta_union_agg(c, SET_BITS).alias(c) for c in ("accounts", "technicians")]
    )
    before = months.select(F.add_months("month", 1).alias("month"), F.col("accounts").alias("earlier"))
    back = F.theta_sketch_estimate(F.theta_intersection("accounts", "earlier"))
    return months.join(before, "month", "left").select(
        "month",
        "tickets",
        F.theta_sketch_estimate("accounts").cast("double").alias("accounts_estimate"),
        F.theta_sketch_estimate("technicians").cast("double").alias("technicians_estimate"),
        F.when(F.col("earlier").isNull(), 0.0).otherwise(back.cast("double")).alias("returning_estimate"),
    )
