"""Trend jobs: history per scope, patterns with history, rising patterns, window
over window changes, a daily backtest and monthly counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from ticketlens.operators import changes, detect, history as hist
from ticketlens.operators.ordering import rank_rows
from ticketlens.operators.window import Window, between, in_window, ntz_literal
from ticketlens.plans.detection import STANDARD, tickets


def history_trend(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Recent against prior ticket volume for every account and issue scope."""
    return hist.history(tickets(spark, data_dir), window)


def patterns_with_history(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Every detected pattern with its scope's trend context."""
    t = tickets(spark, data_dir)
    patterns = detect.detect_patterns(in_window(t, window))
    joined = hist.attach(patterns, hist.history(t, window))
    return joined.select(
        *detect.PATTERN_KEY,
        "ticket_count",
        "all_time_count",
        "first_seen",
        "recent_count",
        "prior_count",
        "trend_pct",
        "trend",
        "trend_label",
    )


def rising_patterns(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Patterns whose scope is new or increasing: new ones by recent volume, then
    increasing ones by growth."""
    rising = patterns_with_history(spark, data_dir, window).where(F.col("trend").isin(hist.NEW, hist.INCREASING))
    order = [
        F.when(F.col("trend") == hist.NEW, 0).otherwise(1).asc(),
        F.when(F.col("trend") == hist.NEW, F.col("recent_count")).otherwise(F.lit(0)).desc(),
        F.col("trend_pct").desc_nulls_last(),
        F.col("pattern_type").asc(),
        F.col("account").asc(),
        F.col("group_key").asc(),
    ]
    return rank_rows(rising, order).select(
        "rank",
        *detect.PATTERN_KEY,
        "ticket_count",
        "recent_count",
        "prior_count",
        "trend_pct",
        "trend",
    )


def pattern_changes_between_windows(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Recurring-issue and repeat-contact patterns of this window against the previous
    equally long period: new, gone or continuing."""
    t = tickets(spark, data_dir)
    since = window.start
    previous_start = since - timedelta(days=window.length_days)
    kinds = [detect.RECURRING, detect.REPEAT]
    current = detect.detect_patterns(in_window(t, window), kinds).select(
        *detect.PATTERN_KEY, F.col("ticket_count").alias("current_count")
    )
    previous = detect.detect_patterns(between(t, previous_start, since), kinds).select(
        *detect.PATTERN_KEY, F.col("ticket_count").alias("previous_count")
    )
    both = current.join(previous, detect.PATTERN_KEY, "full_outer")
    status = (
        F.when(F.col("previous_count").isNull(), F.lit("new"))
        .when(F.col("current_count").isNull(), F.lit("gone"))
        .otherwise(F.lit("continuing"))
    )
    zero = F.lit(0).cast("long")
    return both.select(
        *detect.PATTERN_KEY,
        status.alias("status"),
        F.coalesce("current_count", zero).alias("current_count"),
        F.coalesce("previous_count", zero).alias("previous_count"),
    )


def daily_pattern_backtest(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 6, 1),
    last_day: date = date(2026, 6, 30),
    window_days: int = 30,
) -> DataFrame:
    """Replay detection for each day D in ``[first_day, last_day]`` over
    ``D - window_days <= created < D`` and count each detector's patterns.

    One job for all days: tickets are counted per pattern key and day of creation, and
    only those counts are spread over the (at most ``window_days``) replay days whose
    window holds them.
    """
    t = tickets(spark, data_dir)
    lo = first_day - timedelta(days=window_days)
    relevant = t.where(
        (F.col("created") >= ntz_literal(lo)) & (F.col("created") < ntz_literal(last_day))
    ).select("ticket_number", "account", "issue_type", "resources", "created")
    day = F.to_date("created")
    days = F.sequence(
        F.greatest(F.date_add("day", 1), F.lit(first_day)),
        F.least(F.date_add("day", window_days), F.lit(last_day)),
    )

    def replayed(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        daily = rows.groupBy(*keys, day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
        return daily.withColumn("as_of", F.explode(days)).groupBy("as_of", *keys).agg(F.sum("n").alias(name))

    grouped = replayed(detect.keyed_members(relevant), detect.PATTERN_KEY, "ticket_count")
    per_day = grouped.where(detect.large_enough(detect.MIN_SIZE)).groupBy("as_of").agg(
        F.count_if(F.col("pattern_type") == detect.RECURRING).alias("recurring"),
        F.count_if(F.col("pattern_type") == detect.REPEAT).alias("repeat"),
        F.count_if(F.col("pattern_type") == detect.BURST).alias("burst"),
        F.max("ticket_count").alias("largest"),
    )
    sizes = replayed(relevant, [], "window_tickets")
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("as_of"))
    zero = F.lit(0).cast("long")
    return (
        calendar.join(sizes, "as_of", "left")
        .join(per_day, "as_of", "left")
        .select(
            "as_of",
            F.coalesce("window_tickets", zero).alias("window_tickets"),
            F.coalesce("recurring", zero).alias("recurring"),
            F.coalesce("repeat", zero).alias("repeat"),
            F.coalesce("burst", zero).alias("burst"),
            "largest",
        )
    )


def monthly_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated store tickets per account, issue type and calendar month, with the
    account's month total."""
    t = tickets(spark, data_dir).where(F.col("created").isNotNull())
    counts = t.groupBy("account", "issue_type", F.trunc(F.to_date("created"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets")
    )
    return counts.withColumn("accounts_total", F.sum("tickets").over(W.partitionBy("account", "month")))


def volume_change_points(spark: SparkSession, data_dir: str, as_of: date = STANDARD.as_of) -> DataFrame:
    """For every account and issue, the week in which its ticket volume changed most clearly."""
    return changes.change_points(changes.weekly_counts(tickets(spark, data_dir), as_of), as_of)
