"""Evidence jobs: representative samples, evidence lines and model prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import cache, detect, evidence, history, rank
from ticketlens.operators.window import Window, in_window
from ticketlens.plans.detection import STANDARD, tickets
from ticketlens.session import kept

MEMBER_DETAIL = ("created", "sub_issue_type", "issue_type", "description_length")


def detailed_members(window_tickets: DataFrame, patterns: DataFrame) -> DataFrame:
    """Members with what sampling and histograms need; texts stay behind, only their length comes along."""
    measured = window_tickets.withColumn("description_length", F.length("description"))
    return detect.pattern_members(measured, patterns, columns=MEMBER_DETAIL)


def _patterns_and_members(spark, data_dir, window):
    w = in_window(tickets(spark, data_dir), window)
    patterns = detect.detect_patterns(w)
    return w, patterns, detailed_members(w, patterns)


def representative_sample(
    spark: SparkSession, data_dir: str, window: Window = STANDARD, k: int = evidence.SAMPLE_SIZE
) -> DataFrame:
    """Up to ``k`` evidence tickets per pattern, sub-issue variety first."""
    _, _, members = _patterns_and_members(spark, data_dir, window)
    return evidence.representative_sample(members, k)


def evidence_lines(
    spark: SparkSession, data_dir: str, window: Window = STANDARD, k: int = evidence.SAMPLE_SIZE
) -> DataFrame:
    """The evidence lines a prompt cites for each pattern."""
    w, patterns, members = _patterns_and_members(spark, data_dir, window)
    return evidence.evidence_lines(evidence.representative_sample(members, k), w, patterns)


def prompts_for(
    patterns: DataFrame,
    members: DataFrame,
    window_tickets: DataFrame,
    hist: DataFrame | None,
    k: int = evidence.SAMPLE_SIZE,
) -> DataFrame:
    """One prompt per given pattern (pattern columns plus ``prompt``)."""
    sample = evidence.representative_sample(members, k)
    lines = evidence.evidence_lines(sample, window_tickets, patterns)
    blocks = evidence.evidence_block(lines)
    breakdown = detect.breakdown_arrays(detect.pattern_breakdown(members))
    rows = patterns.join(breakdown, detect.PATTERN_KEY, "left").join(blocks, detect.PATTERN_KEY, "left")
    if hist is not None:
        rows = history.attach(rows, hist)
    return rows.withColumn("prompt", evidence.prompt_text(rows))


def prompt_table(
    spark: SparkSession,
    data_dir: str,
    window: Window = STANDARD,
    model: str = cache.DEFAULT_MODEL,
    force_refresh: bool = False,
) -> DataFrame:
    """Prompts for the significant patterns the result cache cannot answer."""
    from ticketlens.plans.recommending import cache_latest

    t = tickets(spark, data_dir)
    w = in_window(t, window)
    ranked = kept(rank.rank_patterns(detect.detect_patterns(w), 20), "ranked")
    significant = rank.significant(ranked)
    members = detailed_members(w, significant)
    with_fp = cache.with_fingerprint(significant, members, model)
    misses = cache.lookup(with_fp, cache_latest(spark, data_dir), force_refresh).where(~F.col("hit"))
    misses = misses.select(*ranked.columns, F.col("fingerprint").alias("cache_key"))
    built = prompts_for(misses, members, w, history.history_if_windowed(t, window, misses))
    return built.select("rank", *detect.PATTERN_KEY, "cache_key", "prompt")
