"""Store and account reports: data quality, lateness, name variants, technician
load, pattern coverage, and short descriptions."""

from __future__ import annotations

import re
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.text import primary_contact, short_description as short_text
from ticketlens.operators import detect
from ticketlens.operators.components import components
from ticketlens.operators.keywords import ticket_words
from ticketlens.operators.similar import linked_sets
from ticketlens.operators.window import Window
from ticketlens.plans.detection import STANDARD, tickets, window_tickets
from ticketlens.session import kept

DAY_MICROS = 86_400_000_000


def short_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored ticket's first 300 characters, stripped."""
    return tickets(spark, data_dir).select("ticket_number", short_text("description").alias("short_description"))


def store_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, stored tickets whose fields weaken detection."""
    return tickets(spark, data_dir).groupBy("account").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("created").isNull()).alias("undated"),
        F.count_if(F.col("issue_type") == "").alias("blank_issue"),
        F.count_if(F.col("sub_issue_type") == "").alias("blank_sub_issue"),
        F.count_if(F.col("resources") == "").alias("no_resources"),
        F.count_if(F.col("total_hours") == 0.0).alias("zero_hours"),
        F.count_if((F.col("issue_type") == "email") | (F.col("sub_issue_type") == "phish")).alias("lower_noise"),
    )


def late_arrivals(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Per account, how long tickets took to reach the store after creation.

    ``created`` is a wall-clock time read as UTC, whatever the session zone.
    """
    created_instant = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("created")).cast("timestamp")
    lag = F.unix_micros(F.col("imported_at")) - F.unix_micros(created_instant)
    dated = F.col("created").isNotNull()
    return (
        tickets(spark, data_dir)
        .withColumn("_lag", F.when(dated, lag))
        .groupBy("account")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(~dated).alias("undated"),
            F.count_if(F.col("_lag") > F.lit(late_days * DAY_MICROS)).alias("late"),
            F.floor(F.max("_lag") / F.lit(DAY_MICROS)).cast("long").alias("max_lag_days"),
        )
    )


def _normal_name(name: str) -> str:
    folded = re.sub(r"\s+", " ", name.casefold()).strip()
    for suffix in (" inc.", " inc"):
        if folded.endswith(suffix):
            return folded[: -len(suffix)]
    return folded


@F.pandas_udf(T.StringType())
def normal_account(names: pd.Series) -> pd.Series:
    """Case-folded, white-space-collapsed account name without an Inc. suffix."""
    return names.map(_normal_name)


def account_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account names that differ only in case, spacing or an Inc. suffix.

    Counts are taken per exact account first; only the distinct names (a small
    table) pass through the Python normaliser.
    """
    per_account = tickets(spark, data_dir).groupBy("account").agg(F.count(F.lit(1)).alias("n"))
    normed = per_account.withColumn("norm", normal_account("account")).where(~F.col("norm").isin("", "unknown"))
    return (
        normed.groupBy("norm")
        .agg(F.array_sort(F.collect_list("account")).alias("variants"), F.sum("n").alias("tickets"))
        .where(F.size("variants") >= 2)
    )


def technician_load(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Per primary technician: window tickets, distinct accounts, repeat-contact patterns anchored."""
    w = window_tickets(spark, data_dir, window)
    with_contact = w.withColumn("contact", primary_contact("resources")).where(F.col("contact") != "")
    load = with_contact.groupBy("contact").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("account").alias("accounts")
    )
    anchored = (
        detect.detect_patterns(w, [detect.REPEAT])
        .groupBy("contact")
        .agg(F.count(F.lit(1)).alias("repeat_patterns"))
    )
    return load.join(anchored, "contact", "left").select(
        "contact", "tickets", "accounts", F.coalesce("repeat_patterns", F.lit(0).cast("long")).alias("repeat_patterns")
    )


def account_noise_coverage(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Per account: window tickets, those in at least one pattern (counted once), pattern count."""
    w = window_tickets(spark, data_dir, window)
    patterns = detect.detect_patterns(w)
    members = detect.pattern_members(w, patterns, columns=())
    covered = members.select("account", "ticket_number").distinct().groupBy("account").agg(
        F.count(F.lit(1)).alias("in_patterns")
    )
    per_account = patterns.groupBy("account").agg(F.count(F.lit(1)).alias("patterns"))
    totals = w.groupBy("account").agg(F.count(F.lit(1)).alias("tickets"))
    zero = F.lit(0).cast("long")
    return (
        totals.join(covered, "account", "left")
        .join(per_account, "account", "left")
        .select(
            "account",
            "tickets",
            F.coalesce("in_patterns", zero).alias("in_patterns"),
            F.coalesce("patterns", zero).alias("patterns"),
            (F.coalesce("in_patterns", zero).cast("double") / F.col("tickets").cast("double")).alias("coverage"),
        )
    )


def overlapping_pattern_groups(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Patterns grouped transitively by shared member tickets, with group sizes."""
    w = window_tickets(spark, data_dir, window)
    members = detect.pattern_members(w, detect.detect_patterns(w), columns=())
    # a name that contains the separator could read as another pattern's, so nodes are structs
    edges = members.select(*detect.PATTERN_KEY, F.struct(*detect.PATTERN_KEY).alias("node"), F.col("ticket_number").alias("item"))
    groups = components(edges.select("node", "item"))
    labelled = edges.join(groups, "node")
    sizes = labelled.groupBy("component").agg(
        F.count_distinct("node").alias("group_patterns"),
        F.count_distinct("item").alias("group_tickets"),
        F.min(F.concat_ws("|", *detect.PATTERN_KEY)).alias("group_id"),
    )
    patterns = labelled.select(*detect.PATTERN_KEY, "component").distinct()
    return patterns.join(sizes, "component").select(
        *detect.PATTERN_KEY, "group_id", "group_patterns", "group_tickets"
    )


def account_merged_patterns(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """The three detectors over the window with account names folded as
    :func:`account_variants` folds them, so one customer typed several ways forms
    one cluster. ``account`` is the folded name; ``variants`` counts the spellings
    merged into the pattern. Blank and ``unknown`` names keep their own spelling.

    Only the distinct account names pass through the Python folding; the mapping
    is joined back to the window (AQE broadcasts it when it is small).
    """
    w = window_tickets(spark, data_dir, window)
    names = w.select("account").distinct().withColumn("_norm", normal_account("account"))
    mapping = names.select(
        "account",
        F.when(F.col("_norm").isin("", "unknown"), F.col("account")).otherwise(F.col("_norm")).alias("_folded"),
    )
    folded = w.join(mapping, "account").withColumnRenamed("account", "_spelling").withColumnRenamed(
        "_folded", "account"
    )
    patterns = detect.detect_patterns(folded)
    spellings = (
        detect.keyed_members(folded, extra=["_spelling"])
        .groupBy(*detect.PATTERN_KEY)
        .agg(F.count_distinct("_spelling").alias("variants"))
    )
    return patterns.join(spellings, detect.PATTERN_KEY).select(*detect.PATTERN_COLUMNS, "variants")


def untyped_recurring_issues(spark: SparkSession, data_dir: str, least_shared: Fraction = Fraction(7, 10)) -> DataFrame:
    """Groups of an account's tickets without issue type that are linked by the words they share.

    Tickets with equal words are one set, so a text that comes again and again is compared
    once, and only links that join groups leave the comparison, not all pairs that are alike.
    """
    untyped = tickets(spark, data_dir).where("issue_type = ''").select("account", "ticket_number", F.array_sort(ticket_words()).alias("items"))
    name = F.sha2(F.to_json(F.struct("account", "items")), 256)
    worded = kept(untyped.where(F.size("items") > 0).withColumn("id", name), "untyped")
    sets = worded.groupBy("id").agg(F.first("account").alias("account"), F.first("items").alias("items"))
    alike = kept(linked_sets(sets, ["account"], least_shared), "alike")
    groups = components(alike.unionByName(alike.select("item", F.col("item").alias("node"))))
    members = worded.join(groups.withColumnRenamed("node", "id"), "id", "left").groupBy("account", F.coalesce("component", "id").alias("group"))
    return members.agg(F.array_sort(F.collect_list("ticket_number")).alias("ticket_numbers")).where(F.size("ticket_numbers") > 1).select(
        "account",
        F.element_at("ticket_numbers", 1).alias("first_ticket"),
        F.size("ticket_numbers").cast("long").alias("ticket_count"),
        "ticket_numbers",
    )
