"""Detection jobs over the ticket store: the window, its summaries, the three
detectors, and the ranked pattern table.

Every job takes ``(spark, data_dir)`` plus keyword parameters whose defaults
describe a standard run: 30 days back from 2026-07-01, undated tickets kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.numeric import round_half_even, shortest_text
from ticketlens.functions.text import primary_contact
from ticketlens.operators import cover, detect, keywords, rank
from ticketlens.operators.window import Window, in_window
from ticketlens.session import kept
from ticketlens.sources.tables import read_table

STANDARD = Window()


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def window_tickets(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    return in_window(tickets(spark, data_dir), window)


def detection_window(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """The store tickets a detection run sees."""
    return window_tickets(spark, data_dir, window).select("ticket_number", "account", "issue_type", "created")


def window_overview(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """One row: tickets in the window and distinct account strings among them."""
    return window_tickets(spark, data_dir, window).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("account").alias("accounts")
    )


def top_accounts(spark: SparkSession, data_dir: str, window: Window = STANDARD, limit: int = 10) -> DataFrame:
    """The accounts with the most window tickets."""
    return rank.top_counts(window_tickets(spark, data_dir, window), "account", limit)


def top_issue_types(spark: SparkSession, data_dir: str, window: Window = STANDARD, limit: int = 10) -> DataFrame:
    """The most frequent issue types of the window, blank included."""
    return rank.top_counts(window_tickets(spark, data_dir, window), "issue_type", limit)


def primary_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored ticket's primary technician."""
    return tickets(spark, data_dir).select(
        "ticket_number", "resources", primary_contact("resources").alias("contact")
    )


def _one_detector(spark, data_dir, window, detector, columns):
    found = detect.detect_patterns(window_tickets(spark, data_dir, window), detectors=[detector])
    return found.select(*columns)


STAT_COLUMNS = ["ticket_count", "unique_contacts", "cluster_age_days", "recurrence_rate", "account_noise_ratio"]


def recurring_issues(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Account and issue-type pairs that recur in the window."""
    return _one_detector(spark, data_dir, window, detect.RECURRING, ["account", "issue_type", *STAT_COLUMNS])


def repeat_contacts(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Technicians handling repeated tickets of one account in the window."""
    return _one_detector(
        spark, data_dir, window, detect.REPEAT, ["account", "contact", "issue_type", *STAT_COLUMNS]
    )


def same_day_bursts(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Accounts opening three or more tickets on one calendar day."""
    return _one_detector(
        spark, data_dir, window, detect.BURST, ["account", "burst_date", "issue_type", *STAT_COLUMNS]
    )


def all_patterns(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """All three detectors' patterns as one table."""
    return detect.detect_patterns(window_tickets(spark, data_dir, window)).select(*detect.PATTERN_COLUMNS)


def all_time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three detectors over the entire history, undated tickets included."""
    return all_patterns(spark, data_dir, Window.all_time())


def pattern_members(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Member tickets of every pattern."""
    w = window_tickets(spark, data_dir, window)
    return detect.pattern_members(w, detect.detect_patterns(w))


def pattern_breakdown(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Each pattern's member histogram by sub-issue or issue type."""
    w = window_tickets(spark, data_dir, window)
    members = detect.pattern_members(w, detect.detect_patterns(w))
    return detect.pattern_breakdown(members).select(*detect.PATTERN_KEY, "label", "n", "pos")


def pattern_keywords(spark: SparkSession, data_dir: str, window: Window = STANDARD, top: int = 10) -> DataFrame:
    """The words that set each pattern's tickets apart from the rest of the window."""
    w = window_tickets(spark, data_dir, window)
    return keywords.pattern_keywords(w, detect.detect_patterns(w), top)


def ranked_patterns(spark: SparkSession, data_dir: str, window: Window = STANDARD, top: int = 20) -> DataFrame:
    """The first ``top`` patterns with every statistic and their ``rank``."""
    return rank.rank_patterns(all_patterns(spark, data_dir, window), top)


def top_patterns(spark: SparkSession, data_dir: str, window: Window = STANDARD, top: int = 20) -> DataFrame:
    """The ranked top patterns."""
    return ranked_patterns(spark, data_dir, window, top).select(
        "rank",
        "pattern_type",
        "account",
        "group_key",
        "issue_type",
        "ticket_count",
        "unique_contacts",
        "recurrence_rate",
        "account_noise_ratio",
    )


def significant_patterns(
    spark: SparkSession,
    data_dir: str,
    window: Window = STANDARD,
    max_patterns: int = 20,
    min_tickets: int = 3,
) -> DataFrame:
    """Ranked patterns large enough to send for a recommendation."""
    ranked = ranked_patterns(spark, data_dir, window, max_patterns)
    return rank.significant(ranked, max_patterns, min_tickets).select(
        "rank", "pattern_type", "account", "group_key", "issue_type", "ticket_count"
    )


def report_rows(ranked: DataFrame) -> DataFrame:
    """Display form of ranked patterns: cut names, ``<rate>/wk`` and a percentage share."""
    share = round_half_even(F.col("account_noise_ratio") * F.lit(100.0), 1)
    return ranked.select(
        "rank",
        "pattern_type",
        F.substring("account", 1, 35).alias("account"),
        F.substring("issue_type", 1, 25).alias("issue_type"),
        F.col("ticket_count").alias("tickets"),
        F.col("unique_contacts").alias("contacts"),
        F.concat(shortest_text("recurrence_rate"), F.lit("/wk")).alias("rate"),
        F.concat(shortest_text(share), F.lit("%")).alias("share"),
    )


def pattern_report(spark: SparkSession, data_dir: str, window: Window = STANDARD, top: int = 20) -> DataFrame:
    """The ranked top patterns as a display table."""
    return report_rows(ranked_patterns(spark, data_dir, window, top))


def pattern_cover(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """The detected patterns in the order in which they explain most tickets that none before them has.

    ``coverage`` is the share of all window tickets that the patterns up to there explain."""
    w = window_tickets(spark, data_dir, window)
    patterns = kept(detect.detect_patterns(w).select(*detect.PATTERN_KEY, "ticket_count"), "patterns")
    taken = cover.greedy_cover(detect.pattern_members(w, patterns, columns=()))
    total = w.agg(F.count(F.lit(1))).scalar()
    return taken.join(patterns, detect.PATTERN_KEY).select(
        F.col("pos").cast("long").alias("pos"),
        *detect.PATTERN_KEY,
        "ticket_count",
        "added",
        "covered",
        (F.col("covered") / total).alias("coverage"),
    )
