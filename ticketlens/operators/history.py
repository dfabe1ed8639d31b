"""Full-history trend context per (account, issue type) and per whole account.

Counts come from one scan and a two-level aggregate: first per (account,
issue_type), then per account over that much smaller result, instead of
re-reading the store per scope or expanding every row into grouping sets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.numeric import round_half_even, shortest_text
from ticketlens.operators.detect import MULTIPLE, RECURRING
from ticketlens.operators.window import Window, ntz_literal

INCREASING, DECREASING, STABLE, NEW = "INCREASING", "DECREASING", "STABLE", "NEW"
NO_PRIOR_LABEL = "No data in prior period (new or recently emerged pattern)"

HISTORY_COLUMNS = [
    "account",
    "issue_type",
    "all_time_count",
    "first_seen",
    "recent_count",
    "prior_count",
    "trend_pct",
    "trend",
    "trend_label",
]


def scope_counts(tickets: DataFrame, window: Window, at: str = "created", weight: Column | None = None) -> DataFrame:
    """all_time, first_seen, recent and prior counts per issue scope and per account.

    Recent is ``created >= since`` or undated; prior is ``since - w <= created < since``
    with ``w`` the window length in days. Rows may stand for several tickets of one day,
    ``weight`` each, with the day in the column ``at``.
    """
    since = window.start
    if since is None:
        raise ValueError("history needs a window start")
    prior_start = since - timedelta(days=window.length_days)
    created = F.col(at)
    recent = created.isNull() | (created >= ntz_literal(since))
    prior = (created >= ntz_literal(prior_start)) & (created < ntz_literal(since))

    def counted(rows: Column) -> Column:
        return F.count_if(rows) if weight is None else F.sum(F.when(rows, weight).otherwise(0))

    per_issue = tickets.groupBy("account", "issue_type").agg(
        counted(F.lit(True)).alias("all_time_count"),
        F.min(created).alias("_first"),
        counted(recent).alias("recent_count"),
        counted(prior).alias("prior_count"),
    )
    per_account = per_issue.groupBy("account").agg(
        F.lit(MULTIPLE).alias("issue_type"),
        F.sum("all_time_count").alias("all_time_count"),
        F.min("_first").alias("_first"),
        F.sum("recent_count").alias("recent_count"),
        F.sum("prior_count").alias("prior_count"),
    )
    issues = per_issue.where(~F.col("issue_type").isin("", MULTIPLE))
    return issues.unionByName(per_account).withColumn("first_seen", F.to_date("_first")).drop("_first")


def with_trend(counts: DataFrame, window_days: int) -> DataFrame:
    """Add ``trend_pct``, ``trend`` and the human-readable ``trend_label``."""
    recent, prior = F.col("recent_count"), F.col("prior_count")
    pct = round_half_even((recent - prior).cast("double") / prior.cast("double") * F.lit(100.0), 1)
    out = counts.withColumn("trend_pct", F.when(prior > 0, pct))
    p = F.col("trend_pct")
    text = shortest_text(p)
    trend = (
        F.when(prior == 0, F.lit(NEW))
        .when(p > 10, F.lit(INCREASING))
        .when(p < -10, F.lit(DECREASING))
        .otherwise(F.lit(STABLE))
    )
    label = (
        F.when(prior == 0, F.lit(NO_PRIOR_LABEL))
        .when(p > 10, F.concat(F.lit("+"), text, F.lit(f"% vs prior {window_days}-day period (INCREASING)")))
        .when(p < -10, F.concat(text, F.lit("% vs prior period (DECREASING)")))
        .otherwise(F.concat(text, F.lit("% vs prior period (STABLE)")))
    )
    return out.withColumn("trend", trend).withColumn("trend_label", label).select(*HISTORY_COLUMNS)


def history(tickets: DataFrame, window: Window) -> DataFrame:
    """Trend context for every scope of the store."""
    return with_trend(scope_counts(tickets, window), window.length_days)


def history_from_days(counts: DataFrame, window: Window) -> DataFrame:
    """As :func:`history`, from ``counts(account, issue_type, day, tickets)``."""
    return with_trend(scope_counts(counts, window, "day", F.col("tickets")), window.length_days)


def history_if_windowed(
    tickets: DataFrame, window: Window, accounts: DataFrame | None = None
) -> DataFrame | None:
    """Trend context for prompts, or None for an all-time run, which has no prior period.

    ``accounts`` (a small DataFrame with an ``account`` column, such as the few
    patterns a run prompts for) limits the history to those accounts' tickets, so
    a run aggregates a handful of scopes instead of the whole store.
    """
    if window.start is None:
        return None
    if accounts is not None:
        tickets = tickets.join(accounts.select("account").distinct(), "account", "left_semi")
    return history(tickets, window)


def scope_issue(pattern_type: str = "pattern_type", issue_type: str = "issue_type"):
    """The history scope a pattern reads: its issue for recurring issues, else the whole account."""
    return F.when(F.col(pattern_type) == RECURRING, F.col(issue_type)).otherwise(F.lit(MULTIPLE))


def attach(patterns: DataFrame, hist: DataFrame) -> DataFrame:
    """Patterns with their scope's history columns (left join; every pattern has a scope)."""
    keyed = patterns.withColumn("_scope", scope_issue())
    h = hist.withColumnRenamed("issue_type", "_scope")
    return keyed.join(h, ["account", "_scope"], "left").drop("_scope")
