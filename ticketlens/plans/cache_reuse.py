"""Cached results for patterns that are no longer exactly those they were written for."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import cache
from ticketlens.operators.running import before_moments
from ticketlens.operators.similar import similar_sets
from ticketlens.plans.recommending import cache_log
from ticketlens.session import kept
from ticketlens.sources.tables import read_table

SCOPE = ["pattern_type", "account", "issue_type", "model"]


def tolerant_cache_lookup(
    spark: SparkSession,
    data_dir: str,
    least_overlap: Fraction = Fraction(9, 10),
    max_patterns: int = 20,
    min_tickets: int = 3,
) -> DataFrame:
    """For every significant pattern of past runs, the cached result whose tickets overlap its own the most.

    A pattern that gained or lost a few tickets has another cache key, so the exact lookup
    sends it to the model again. Here equal scopes are matched by their tickets. Of each cache
    key, the entry that was current when the run looked is the one that counts.
    """
    # runs repeat their patterns and refreshes repeat entries: equal ones share a name and are compared once
    named = lambda *columns: F.sha2(F.to_json(F.struct(*SCOPE, "cache_key", *columns)), 256)
    members = F.array_sort(F.array_distinct(F.array_compact("ticket_numbers"))).alias("items")
    runs = read_table(spark, data_dir, "run_patterns").dropDuplicates(["log_id"]).where(
        (F.col("rank") <= max_patterns) & (F.col("ticket_count") >= min_tickets) & ~F.col("force_refresh")
    ).withColumn("left_id", named())
    clusters = read_table(spark, data_dir, "run_clusters").select("cache_key", members)
    asked = runs.select(F.col("left_id").alias("id"), "cache_key", *SCOPE).distinct().join(clusters, "cache_key")
    log = cache_log(spark, data_dir).dropDuplicates(["run_seq"])
    entries = log.select("*", members).withColumn("right_id", named("items"))
    known = entries.select(F.col("right_id").alias("id"), *SCOPE, "items").distinct()
    pairs = kept(similar_sets(asked, known, SCOPE, least_overlap), "overlaps")

    entry_keys = entries.select("right_id", F.col("cache_key").alias("entry_key")).distinct()
    candidates = kept(pairs.join(entry_keys, "right_id").select("left_id", "entry_key").distinct(), "candidates")
    moments = runs.select("left_id", "log_id", F.col("ran_at").alias("at")).join(candidates, "left_id")
    usable = F.coalesce(cache.typed_result("result_json")["truthy"], F.lit(False))
    events = (
        entries.join(candidates.select(F.col("entry_key").alias("cache_key")), "cache_key", "left_semi")
        .select(
            F.col("cache_key").alias("entry_key"),
            F.col("created_at").alias("at"),
            F.struct("run_seq", "right_id", "created_at", usable.alias("usable")).alias("entry"),
        )
    )
    current = before_moments(events, moments, ["entry_key"], "at", "entry", F.max).where("entry.usable")
    matches = current.withColumn("right_id", F.col("entry.right_id")).join(pairs, ["left_id", "right_id"])
    overlap = F.col("shared") / (F.col("left_size") + F.col("right_size") - F.col("shared"))
    micros = F.unix_micros("at") - F.unix_micros("entry.created_at")
    best = matches.groupBy("log_id").agg(
        F.max(
            F.struct(
                overlap.alias("overlap"),
                F.col("entry.run_seq").alias("matched_seq"),
                (F.col("left_size") - F.col("shared")).alias("added"),
                (F.col("right_size") - F.col("shared")).alias("removed"),
                F.floor(micros / F.lit(86_400_000_000)).alias("age_days"),
            )
        ).alias("best")
    )
    return runs.select("log_id").join(best, "log_id", "left").select(
        "log_id", *[F.col(f"best.{c}").alias(c) for c in ("matched_seq", "overlap", "added", "removed", "age_days")]
    )
