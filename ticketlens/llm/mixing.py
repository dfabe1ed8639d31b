"""Mixes sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but never more than
``max_epochs`` times what it holds; what a clamped source cannot take is shared
among the others by weight until none is above its cap. Documents are then
repeated: each one as often as fits whole into target / source size, and a seeded
part of them once more, so that the words taken meet the target.

The extra round takes documents in the order of a seeded hash until the rest of
the target is reached. Words are summed per hash bucket first; only the documents
of the one bucket in which a source's rest runs out are put in order, so a source
may hold any share of the corpus. The last document is taken if that brings the sum nearer.

Null and empty texts have size 0 and add nothing. A null source is a source of its
own and comes last. Rows are told apart by id and text, so null and repeated ids do no
harm; rows equal in both are repeated alike. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.common import NOT_SPACE_CLASS, written

WEIGHTS = (5, 2, 1)
#: Buckets of the seeded order per source.
BUCKETS = 4096


def text_size(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(NOT_SPACE_CLASS + "+")), F.lit(0)).cast("long")


def row_key(id_column: str) -> Column:
    """A number for a row's id and text, never null."""
    return F.xxhash64(id_column, "text")


def water_fill(sources: DataFrame, total_share: float, max_epochs: float, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds ``target`` to ``sources(source, source_size)``, one row per source.

    Sources in order of their name take the ``weights`` in turn. In order of cap per
    weight, the sources clamped at their cap are a leading run: it ends where the
    level of the remaining ones no longer passes the next cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    levelled = (
        sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(total_share)))
        .withColumn(
            "level",
            (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after),
        )
        .withColumn("open", F.col("level") * F.col("weight") <= F.col("cap"))
        # the level at the first source that stays under its cap holds for all that follow
        .withColumn("level", F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return levelled.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    weights: tuple[int, ...] = WEIGHTS,
    seed: int = 7,
    id_column: str = "doc_id",
) -> DataFrame:
    """Per document of ``docs(id, text, source)``: ``size``, its source's ``source_size`` and
    ``target``, ``repeats``, the words ``taken`` with repeats counted, and ``row_key``."""
    sized = written(
        docs.select(F.col(id_column).alias("id"), "source", text_size(F.col("text")).alias("size"), row_key(id_column).alias("key"))
        .withColumn("order", F.xxhash64(F.lit(seed), "key"))
        .withColumn("bucket", F.pmod("order", F.lit(BUCKETS))),
        "mix-sizes",
    )
    buckets = written(sized.groupBy("source", "bucket").agg(F.sum("size").alias("held")), "mix-buckets")
    sources = written(
        water_fill(buckets.groupBy("source").agg(F.sum("held").alias("source_size")), total_share, max_epochs, weights),
        "mix-targets",
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rest = sources.select(
        F.col("source").alias("s"), "source_size", "target",
        F.floor(rate).alias("whole"),
        (F.col("target") - F.floor(rate) * F.col("source_size")).alias("rest"),
    )
    running = Window.partitionBy("source").orderBy("bucket")
    filled = written(
        buckets.withColumn("before", F.sum("held").over(running) - F.col("held"))
        .join(rest, F.col("source").eqNullSafe(F.col("s")))
        .select("s", F.col("bucket").alias("b"), "held", "before", "source_size", "target", "whole", "rest"),
        "mix-buckets",
    )
    placed = sized.join(filled, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    edge = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("held") > F.col("rest"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
    # with no rest to fill, documents without words get no extra copy either
    below = (F.col("rest") > 0) & (F.col("before") + F.col("held") <= F.col("rest"))
    clear = placed.where(~edge).withColumn("extra", below.cast("long"))
    cut = placed.where(edge).withColumn("reached", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    cut = cut.withColumn("extra", (F.col("reached") + F.col("size") / 2 <= F.col("rest")).cast("long")).drop("reached")
    return (
        clear.unionByName(cut)
        .withColumn("repeats", F.col("whole") + F.col("extra"))
        .select(
            F.col("id").alias(id_column), "size", "source_size", "target", "repeats",
            (F.col("repeats") * F.col("size")).alias("taken"), F.col("key").alias("row_key"),
        )
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with each document as often as ``mix`` says; ``copy`` counts from 0."""
    chosen = mix.groupBy(F.col("row_key").alias("_key")).agg(F.round(F.avg("repeats")).cast("int").alias("_repeats"))
    return (
        docs.join(chosen.where("_repeats > 0").hint("merge"), row_key(id_column) == F.col("_key"))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_repeats") - 1)))
        .drop("_key", "_repeats")
    )
