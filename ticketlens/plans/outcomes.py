"""What became of recommendations: cache use by model, tickets before and after each
recommendation, and the life of every recurring pattern."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import cache, detect
from ticketlens.operators.running import before_moments
from ticketlens.operators.window import DEFAULT_AS_OF, DEFAULT_WINDOW_DAYS, ntz_literal
from ticketlens.plans.detection import tickets
from ticketlens.plans.recommending import cache_latest, cache_log
from ticketlens.session import run_folder
from ticketlens.sources.tables import read_table


def cache_hit_rate_by_model(
    spark: SparkSession, data_dir: str, since: date | None = None, max_patterns: int = 20, min_tickets: int = 3
) -> DataFrame:
    """Per model: significant patterns of past runs that the cache answered, and those sent to the model."""
    runs = read_table(spark, data_dir, "run_patterns").dropDuplicates(["log_id"])
    if since is not None:
        runs = runs.where(F.col("window_start") >= F.lit(since))
    considered = runs.where((F.col("rank") <= max_patterns) & (F.col("ticket_count") >= min_tickets)).select(
        "cache_key", F.col("ran_at").alias("at"), "model", "force_refresh"
    )
    usable = F.coalesce(cache.typed_result("result_json")["truthy"], F.lit(False))
    entries = cache_log(spark, data_dir).select(
        "cache_key",
        F.col("created_at").alias("at"),
        F.struct("run_seq", F.col("created_at"), usable.alias("usable")).alias("entry"),
    )
    found = before_moments(entries, considered, ["cache_key"], "at", "entry", F.max)
    hit = ~F.col("force_refresh") & F.coalesce(F.col("entry.usable"), F.lit(False))
    age = F.timestamp_diff("DAY", F.col("entry.created_at"), F.col("at"))
    counts = found.withColumn("hit", hit).groupBy("model").agg(
        F.count(F.lit(1)).alias("significant"),
        F.count_if("hit").alias("hits"),
        F.max(F.when(F.col("hit"), age)).alias("oldest_hit_days"),
    )
    return counts.select(
        "model",
        "significant",
        "hits",
        (F.col("significant") - F.col("hits")).alias("sent"),
        (F.col("hits") / F.col("significant")).alias("hit_rate"),
        "oldest_hit_days",
    )


def recommendation_payoff(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Each current recommendation's promise against its scope's tickets in the ``days`` before and after it.

    Only recommendations whose later period ended by ``as_of`` appear.
    """
    latest_start = datetime(as_of.year, as_of.month, as_of.day, tzinfo=timezone.utc) - timedelta(days=days)
    typed = cache_latest(spark, data_dir).where(F.col("created_at") <= F.lit(latest_start)).withColumn(
        "_r", cache.typed_result("result_json")
    )
    given = typed.where(F.col("_r.parsed") & F.col("_r.truthy") & F.col("_r.converted")).select(
        "cache_key", "pattern_type", "account", "issue_type", "created_at", F.col("_r.estimate").alias("estimate")
    )
    # a null scope stands for all of an account's tickets
    scope = F.when(~F.col("issue_type").isin(detect.MULTIPLE, ""), F.col("issue_type"))
    length = F.make_dt_interval(F.lit(days))
    edges = F.array(F.col("created_at") - length, F.col("created_at"), F.col("created_at") + length)
    moments = given.select("cache_key", "account", scope.alias("scope"), F.posexplode(edges).alias("edge", "at"))
    # only accounts that got a recommendation have anything to compare
    dated = tickets(spark, data_dir).where(F.col("created").isNotNull()).join(given.select("account"), "account", "left_semi")
    events = dated.select(
        "account",
        F.explode(F.array(F.col("issue_type"), F.lit(None))).alias("scope"),
        F.col("created").cast("timestamp").alias("at"),
        F.lit(1).cast("long").alias("n"),
    )
    counted = before_moments(events, moments, ["account", "scope"], "at", "n").groupBy("cache_key").agg(
        *[F.coalesce(F.max(F.when(F.col("edge") == i, F.col("n"))), F.lit(0)).alias(f"n{i}") for i in range(3)]
    )
    compared = given.join(counted, "cache_key").withColumns(
        {"before": F.col("n1") - F.col("n0"), "after": F.col("n2") - F.col("n1")}
    )
    prevented = F.col("before") - F.col("after")
    return compared.select(
        *given.columns, "before", "after", prevented.alias("prevented"), (prevented >= F.col("estimate")).alias("promise_kept")
    )


def pattern_lifecycle(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Every recurring issue and repeat contact over consecutive windows of the whole history.

    The windows' patterns are written as ``pattern_history`` in the run folder. A pattern
    stopped when it ended after a recommendation that named one of its tickets.
    """
    last_start = as_of - timedelta(days=days)
    passed = F.floor(F.date_diff(F.to_date("created"), F.lit(last_start)) / days)
    dated = tickets(spark, data_dir).where(F.col("created") < ntz_literal(as_of)).withColumn(
        "window_start", F.date_add(F.lit(last_start), (passed * days).cast("int"))
    )
    members = detect.keyed_members(dated, [detect.RECURRING, detect.REPEAT], extra=["window_start"])
    in_one_window = ["window_start", *detect.PATTERN_KEY]
    path = os.path.join(run_folder(spark, "lifecycle"), "pattern_history")
    members.groupBy(*in_one_window).agg(F.count(F.lit(1)).alias("ticket_count")).where(
        detect.large_enough({kind: detect.MIN_SIZE[kind] for kind in (detect.RECURRING, detect.REPEAT)})
    ).write.parquet(path)
    history = spark.read.parquet(path)

    # the last recommendation that names a ticket in its scope, so that each member meets one row at most
    scope = ["pattern_type", "account", "issue_type", "ticket_number"]
    named = (
        cache_log(spark, data_dir)
        .withColumn("ticket_number", F.explode(F.array_distinct("ticket_numbers")))
        .groupBy(*scope)
        .agg(F.max(F.struct("created_at", "run_seq", "cache_key")).alias("_given"))
    )
    issue_type = F.when(F.col("pattern_type") == detect.RECURRING, F.col("group_key")).otherwise(F.lit(detect.MULTIPLE))
    given = (
        members.withColumn("issue_type", issue_type)
        .select(*in_one_window, "issue_type", "ticket_number")
        .join(named, scope)
        .join(history, in_one_window, "left_semi")
        .groupBy(*detect.PATTERN_KEY)
        .agg(F.max("_given").alias("_given"))
    )
    lives = history.groupBy(*detect.PATTERN_KEY).agg(
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.count(F.lit(1)).alias("windows"),
        F.max("ticket_count").alias("peak"),
    )
    still_open = F.col("last_window") == F.lit(last_start)
    recommended_at = F.col("_given.created_at")
    return lives.join(given, detect.PATTERN_KEY, "left").select(
        *lives.columns,
        F.when(still_open, F.lit("open")).otherwise(F.lit("resolved")).alias("status"),
        F.col("_given.cache_key").alias("cache_key"),
        recommended_at.alias("recommended_at"),
        F.coalesce(~still_open & (F.col("last_window").cast("timestamp") < recommended_at), F.lit(False)).alias("stopped"),
    )
