"""Words that set a pattern's tickets apart from the other tickets of the window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.detect import PATTERN_KEY, keyed_members

LEAST_LETTERS = 3


def ticket_words() -> Column:
    """The distinct lower-case words of a ticket's title and description."""
    found = [
        F.regexp_extract_all(F.lower(F.coalesce(F.col(c), F.lit(""))), F.lit(rf"\p{{L}}{{{LEAST_LETTERS},}}"), F.lit(0))
        for c in ("title", "description")
    ]
    return F.array_union(*found)


def pattern_keywords(window_tickets: DataFrame, patterns: DataFrame, top: int = 10) -> DataFrame:
    """Per pattern its ``top`` words by how far their members exceed the window's usual share.

    Counts combine before they are shuffled, and each task passes on only its best words
    of a pattern, so neither a common word nor a large pattern burdens one task.
    """
    worded = window_tickets.withColumn("words", ticket_words())
    everywhere = worded.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("everywhere"))
    sizes = patterns.select(*PATTERN_KEY, "ticket_count")
    members = (
        keyed_members(worded, extra=["words"])
        .join(sizes, PATTERN_KEY)
        .select(*PATTERN_KEY, "ticket_count", F.explode("words").alias("word"))
        .groupBy(*PATTERN_KEY, "ticket_count", "word")
        .agg(F.count(F.lit(1)).alias("members"))
    )
    total = window_tickets.agg(F.count(F.lit(1))).scalar()
    score = F.col("members") * total - F.col("ticket_count") * F.col("everywhere")
    best = Window.partitionBy(*PATTERN_KEY).orderBy(F.col("score").desc(), F.col("word").asc())
    return (
        members.join(everywhere, "word")
        .withColumn("score", score)
        .where("score > 0")
        .withColumn("pos", F.row_number().over(best))
        .where(F.col("pos") <= top)
        .select(*PATTERN_KEY, "pos", "word", "members", "everywhere", "score")
    )
