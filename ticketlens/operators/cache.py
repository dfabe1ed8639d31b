"""Result cache: fingerprints, latest-per-key view, hit/miss split, drift and reports.

The cache is an append-only log; the current entry of a key is the row with the
greatest ``run_seq`` (``max_by`` in one aggregate, combined map-side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.replies import RECOMMENDATION_FIELDS, decoded
from ticketlens.operators.calls import priority_order
from ticketlens.operators.detect import PATTERN_KEY
from ticketlens.operators.fingerprint import fingerprints
from ticketlens.operators.ordering import rank_rows

DEFAULT_MODEL = "assist-large-2025-11"

CACHE_COLUMNS = [
    "cache_key",
    "pattern_type",
    "account",
    "issue_type",
    "ticket_numbers",
    "result_json",
    "model",
    "created_at",
    "run_seq",
]


def latest(log: DataFrame) -> DataFrame:
    """One row per cache_key: the entry with the greatest run_seq, unchanged."""
    others = [c for c in CACHE_COLUMNS if c != "cache_key"]
    picked = log.groupBy("cache_key").agg(F.max_by(F.struct(*others), F.col("run_seq")).alias("_e"))
    return picked.select("cache_key", *[F.col(f"_e.{c}").alias(c) for c in others])


def member_lists(members: DataFrame) -> DataFrame:
    """Per pattern: its member ticket numbers (unordered array). Only for the few
    patterns whose cache entry must store its members."""
    return members.groupBy(*PATTERN_KEY).agg(F.collect_list("ticket_number").alias("members"))


def with_fingerprint(
    patterns: DataFrame, members: DataFrame, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Patterns with their ``fingerprint`` for ``model`` (see :mod:`ticketlens.operators.fingerprint`)."""
    fps = fingerprints(patterns, members, [model]).select(*PATTERN_KEY, "fingerprint")
    return patterns.join(fps, PATTERN_KEY)


def typed_result(result_json: Column | str) -> Column:
    """Decoded cache result (struct, see :func:`ticketlens.functions.replies.decoded`)."""
    return decoded(result_json, fenced=False)


def lookup(candidates: DataFrame, current: DataFrame, force_refresh: bool = False) -> DataFrame:
    """Candidates (with ``fingerprint``) marked ``hit`` when the current cache holds a
    truthy result under that key; with ``force_refresh`` everything misses."""
    entries = current.select(F.col("cache_key").alias("fingerprint"), "result_json", "ticket_numbers")
    # decode after the join: only the few entries the candidates point at are parsed
    joined = candidates.join(entries, "fingerprint", "left").withColumn("_r", typed_result("result_json"))
    hit = F.coalesce(F.col("_r.truthy"), F.lit(False))
    if force_refresh:
        hit = F.lit(False)
    return joined.withColumn("hit", hit)


def source_order(members: DataFrame) -> DataFrame:
    """Per pattern: member ticket numbers ordered by created (nulls last), then number."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("created").isNull().alias("_undated"), "created", "ticket_number")))
    return members.groupBy(*PATTERN_KEY).agg(
        F.transform(ordered, lambda s: s["ticket_number"]).alias("source_ticket_numbers")
    )


PRIORITY_LABELS = {"high": "*** HIGH ***", "medium": "  MEDIUM   ", "low": "   LOW    "}
TYPE_LABELS = {
    "automation": "Automation",
    "training": "User Training",
    "process_change": "Process Change",
    "sales_opportunity": "Sales Opportunity",
}


def _label(col: Column, labels: dict[str, str], other: Column) -> Column:
    expr = None
    for value, label in labels.items():
        expr = (F.when(col == value, F.lit(label)) if expr is None else expr.when(col == value, F.lit(label)))
    return expr.otherwise(other)


def report(current: DataFrame, ticket_limit: int = 8) -> DataFrame:
    """Display rows for every current entry whose result converts, ranked by priority,
    estimate and key."""
    typed = current.withColumn("_r", typed_result("result_json")).where(
        F.coalesce(F.col("_r.parsed") & F.col("_r.converted"), F.lit(False))
    )
    rows = typed.select(
        "cache_key",
        "account",
        "ticket_numbers",
        *[F.col(f"_r.{f}").alias(f) for f in RECOMMENDATION_FIELDS],
    )
    order = [priority_order().asc(), F.col("estimate").desc_nulls_last(), F.col("cache_key").asc()]
    ranked = rank_rows(rows, order)
    priority, rtype = F.col("priority"), F.col("recommendation_type")
    shown = F.array_join(F.slice("ticket_numbers", 1, ticket_limit), ", ")
    tickets = F.when(F.size("ticket_numbers") > ticket_limit, F.concat(shown, F.lit(" ..."))).otherwise(shown)
    return ranked.select(
        "rank",
        "cache_key",
        "account",
        _label(priority, PRIORITY_LABELS, F.upper(priority)).alias("priority_label"),
        _label(rtype, TYPE_LABELS, rtype).alias("type_label"),
        tickets.alias("tickets"),
        F.concat(F.lit("~"), F.col("estimate").cast("string"), F.lit(" tickets/mo prevented")).alias("impact"),
    )
