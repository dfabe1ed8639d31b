"""Top-k summaries and pattern ranking.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its
own top k and only those reach the final merge, so no global sort happens. The
``rank`` column is numbered after the cut, over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.detect import detector_order
from ticketlens.operators.ordering import rank_rows


def _number(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank`` 1..n in ``order`` to an already cut (small) DataFrame."""
    return rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_counts(df: DataFrame, key: str, limit: int = 10, count_name: str = "tickets") -> DataFrame:
    """The ``limit`` most frequent values of ``key``: count descending, then value by code point."""
    if limit <= 0:
        raise ValueError("limit must be positive")
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(key).asc()]
    cut = counts.orderBy(*order).limit(limit)
    return _number(cut, order).select("rank", key, count_name)


def top_totals(counts: DataFrame, key: str, weight: str, limit: int = 10, count_name: str = "tickets") -> DataFrame:
    """As :func:`top_counts`, over pre-aggregated rows carrying a ``weight`` count."""
    if limit <= 0:
        raise ValueError("limit must be positive")
    totals = counts.groupBy(key).agg(F.sum(weight).cast("long").alias(count_name))
    order = [F.col(count_name).desc(), F.col(key).asc()]
    return _number(totals.orderBy(*order).limit(limit), order).select("rank", key, count_name)


def pattern_order() -> list[Column]:
    """Size, then contact spread, both descending; then detector order, account, group key."""
    return [
        F.col("ticket_count").desc(),
        F.col("unique_contacts").desc(),
        detector_order("pattern_type").asc(),
        F.col("account").asc(),
        F.col("group_key").asc(),
    ]


def rank_patterns(patterns: DataFrame, top: int | None = 20) -> DataFrame:
    """The first ``top`` patterns by size, then contact spread; ties go by detector
    order (recurring, repeat, burst), account and group key. ``None`` ranks them all."""
    if top is None:
        return rank_rows(patterns, pattern_order())
    if top <= 0:
        raise ValueError("top must be positive")
    cut = patterns.orderBy(*pattern_order()).limit(top)
    return _number(cut, pattern_order())


def significant(ranked: DataFrame, max_patterns: int | None = 20, min_tickets: int = 3) -> DataFrame:
    """Of the ranked patterns, those within the first ``max_patterns`` with at least
    ``min_tickets`` tickets; ranks keep their gaps."""
    large = ranked.where(F.col("ticket_count") >= min_tickets)
    return large if max_patterns is None else large.where(F.col("rank") <= max_patterns)
